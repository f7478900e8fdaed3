"""Death risk: held-out loss against the share of deaths by severity, and tables without anything to learn from."""

import numpy as np

from tests.conftest import data_dir
from wardline.plans.risk import death_risk
from wardline.sources.tables import read_table


def loss(died, probability):
    p = np.clip(np.where(died, probability, 1 - probability), 0.001, 0.999)
    return -np.log(p).mean()


def test_held_out_loss_is_as_good_as_shares_by_severity(spark):
    out = death_risk(spark, data_dir("sf0.01")).toPandas()
    assert len(out) == read_table(spark, data_dir("sf0.01"), "admission").count()
    assert out.death_probability.between(0, 1).all()
    out["worst_severity"] = out.worst_severity.fillna("none")
    known = out[out.died.notna()].astype({"died": bool})
    learn, test = known[~known.held_out], known[known.held_out]
    shares = learn.groupby("worst_severity").died.mean()
    assert loss(test.died, test.death_probability) <= 1.02 * loss(test.died, test.worst_severity.map(shares))


def test_without_finished_admissions(spark, tmp_path):
    for name in ("admission", "patient", "patient_examination", "medical_history"):
        table = read_table(spark, data_dir("sf0.001"), name)
        if name == "admission":
            table = table.filter("discharge_type IS NULL")
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    rows = death_risk(spark, str(tmp_path)).select("death_probability").distinct().collect()
    assert [r.death_probability for r in rows] == [0.5]
