"""The spread of cases over time, asked in SQL with the functions that take a clock."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .catalog import register_tables
from .loads import BIRTH_DATE_SQL

MONTHS = tuple(dt.datetime(2020 + month // 12, month % 12 + 1, 1) for month in range(3, 25))


def spread_by_month(spark: SparkSession, root: str, clocks: Sequence[dt.datetime] = MONTHS) -> DataFrame:
    """Who was in hospital at each of ``clocks``, per home state: patients, their mean age and mean days in hospital so far.

    Each admission is expanded to the clocks that it spans and reduced to one row
    per patient and clock before it meets the patient's home states.  A patient
    with addresses in several states counts in each of them.
    """
    register_tables(spark, root)
    listed = ", ".join(f"TIMESTAMP_NTZ'{clock}'" for clock in clocks)
    return spark.sql(f"""
        WITH spanned AS (
            SELECT patient_id, admission_date, explode(filter(array({listed}),
                   clock -> admission_date <= clock AND (discharge_date IS NULL OR discharge_date > clock))) AS clock
            FROM admission),
        present AS (
            SELECT clock, patient_id, count(*) AS admissions, sum(length_of_stay_at(admission_date, NULL, clock)) AS days
            FROM spanned GROUP BY clock, patient_id),
        born AS (SELECT patient_id, max(read_date(birth_date)) AS birth_date FROM patient GROUP BY patient_id),
        homes AS (SELECT DISTINCT patient_id, state FROM patient_address JOIN address USING (address_id))
        SELECT clock, state, count(*) AS patients, avg(age_at(birth_date, clock)) AS mean_age,
               CAST(sum(days) / sum(admissions) AS DOUBLE) AS mean_days
        FROM present JOIN born USING (patient_id) JOIN homes USING (patient_id)
        GROUP BY clock, state""")


SPREAD_BY_MONTH_SQL = f"""
WITH clocks AS (SELECT unnest(generate_series(TIMESTAMP '2020-04-01', TIMESTAMP '2022-01-01', INTERVAL 1 MONTH)) AS clock),
present AS (SELECT clock, patient_id, count(*) AS n, sum(date_diff('day', admission_date, clock)) AS days FROM admission, clocks
            WHERE admission_date <= clock AND (discharge_date IS NULL OR discharge_date > clock) GROUP BY ALL),
born AS (SELECT patient_id, max({BIRTH_DATE_SQL}) AS birth FROM patient t GROUP BY patient_id),
homes AS (SELECT DISTINCT l.patient_id, a.state FROM patient_address l JOIN address a ON l.address_id = a.address_id)
SELECT clock, state, count(*) AS patients, avg(trunc(date_diff('day', birth, clock) * 24 / 8766.0)) AS mean_age, sum(days) / sum(n) AS mean_days
FROM present JOIN born USING (patient_id) JOIN homes USING (patient_id) GROUP BY clock, state
"""
