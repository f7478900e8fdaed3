"""Declared hospital tables: column types, keys, references, widths and value rules.

Each table is plain data (a ``TableSpec``); the loaders, checks and reports read
these declarations instead of repeating them.  Column names are snake_case and
keys are ``bigint``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    rule: str


@dataclass(frozen=True)
class ListRule:
    """A column whose value must be one of ``allowed``, ignoring case and trailing spaces."""
    rule: str
    column: str
    allowed: tuple[str, ...]


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    key: tuple[str, ...]
    required: tuple[str, ...]
    widths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    list_rules: tuple[ListRule, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


L, S, I, D, TS, B = T.LongType(), T.StringType(), T.IntegerType(), T.DateType(), T.TimestampNTZType(), T.BinaryType()

# Allowed values of the fixed-list rules, as declared for the hospital tables.
SEX_VALUES = ("M", "F")
ADMISSION_TYPES = ("Regular", "Emergency")
DISCHARGE_TYPES = ("Recover", "Dead", "null")
TREATMENT_RESULTS = ("Effective", "Ineffective")
CONDITION_STATES = ("Cured", "Continue", "null")
EXAM_RESULTS = ("Normal", "Abnormal")
EXAM_SEVERITIES = ("Mild", "Moderate", "Severe")

# Ages: the oldest plausible patient and the youngest the hospital admits.
MAX_AGE = 150
MIN_ADMISSION_AGE = 12
HOURS_PER_YEAR = 8766
ZIP_LENGTH = 5

PATIENT = TableSpec(
    "patient",
    _schema(("patient_id", L), ("patient_first_name", S), ("patient_last_name", S), ("birth_date", S), ("sex", S)),
    key=("patient_id",), required=("patient_id",),
    widths={"patient_first_name": 50, "patient_last_name": 50, "sex": 10},
    list_rules=(ListRule("chk_gender", "sex", SEX_VALUES),),
)
EXAMINATION = TableSpec(
    "examination", _schema(("examination_id", L), ("type", S), ("name", S)),
    key=("examination_id",), required=("examination_id",), widths={"type": 50, "name": 50},
)
MEDICAL_CONDITION = TableSpec(
    "medical_condition", _schema(("medical_condition_id", L), ("description", S)),
    key=("medical_condition_id",), required=("medical_condition_id",), widths={"description": 250},
)
CLINICAL_SYMPTOM = TableSpec(
    "clinical_symptom", _schema(("symptom_id", L), ("name", S)),
    key=("symptom_id",), required=("symptom_id",), widths={"name": 50},
)
BED = TableSpec("bed", _schema(("bed_id", L), ("care_level", I)), key=("bed_id",), required=("bed_id",))
ADDRESS = TableSpec(
    "address",
    _schema(("address_id", L), ("street_number", S), ("city", S), ("state", S), ("zip_code", I)),
    key=("address_id",), required=("address_id",),
    widths={"street_number": 100, "city": 50, "state": 50},
)
PHYSICIAN = TableSpec(
    "physician",
    _schema(("physician_id", L), ("physician_first_name", S), ("physician_last_name", S), ("specialty", S)),
    key=("physician_id",), required=("physician_id",),
    widths={"physician_first_name": 50, "physician_last_name": 50, "specialty": 50},
)
TREATMENT = TableSpec(
    "treatment", _schema(("treatment_id", L), ("type", S), ("name", S)),
    key=("treatment_id",), required=("treatment_id",), widths={"type": 100, "name": 200},
)
PATIENT_EXAMINATION = TableSpec(
    "patient_examination",
    _schema(("examination_id", L), ("patient_id", L), ("exam_date", TS), ("exam_result", S), ("exam_severity", S)),
    key=("examination_id", "patient_id"), required=("examination_id", "patient_id"),
    widths={"exam_result": 50, "exam_severity": 50},
    foreign_keys=(ForeignKey("examination_id", "examination", "examination_id", "fk_examination"),
                  ForeignKey("patient_id", "patient", "patient_id", "fk_patient")),
    list_rules=(ListRule("chk_examresult", "exam_result", EXAM_RESULTS),
                ListRule("chk_severity", "exam_severity", EXAM_SEVERITIES)),
)
ADMISSION = TableSpec(
    "admission",
    _schema(("admission_id", L), ("patient_id", L), ("admission_date", TS), ("discharge_date", TS),
            ("admission_type", S), ("discharge_type", S), ("frequency_record", I)),
    key=("admission_id",), required=("admission_id", "patient_id"),
    widths={"admission_type": 10, "discharge_type": 10},
    foreign_keys=(ForeignKey("patient_id", "patient", "patient_id", "fk_patient"),),
    list_rules=(ListRule("chk_admissiontype", "admission_type", ADMISSION_TYPES),
                ListRule("chk_dischargetype", "discharge_type", DISCHARGE_TYPES)),
)
PATIENT_SYMPTOM = TableSpec(
    "patient_symptom",
    _schema(("patient_id", L), ("symptom_id", L), ("start_date", D), ("end_date", D)),
    key=("symptom_id", "patient_id"), required=("patient_id", "symptom_id"),
    foreign_keys=(ForeignKey("patient_id", "patient", "patient_id", "fk_patient"),
                  ForeignKey("symptom_id", "clinical_symptom", "symptom_id", "fk_symptom")),
)
MEDICAL_HISTORY = TableSpec(
    "medical_history",
    _schema(("medical_condition_id", L), ("patient_id", L), ("start_date", D), ("end_date", D),
            ("current_condition", S)),
    key=("medical_condition_id", "patient_id"), required=("medical_condition_id", "patient_id"),
    foreign_keys=(ForeignKey("medical_condition_id", "medical_condition", "medical_condition_id", "fk_condition"),
                  ForeignKey("patient_id", "patient", "patient_id", "fk_patient")),
    list_rules=(ListRule("chk_condition", "current_condition", CONDITION_STATES),),
)
TREATMENT_RESULT = TableSpec(
    "treatment_result",
    _schema(("treatment_result_id", L), ("physician_id", L), ("treatment_id", L), ("patient_id", L),
            ("start_date", TS), ("end_date", TS), ("result", S)),
    key=("treatment_result_id",), required=("treatment_result_id", "physician_id", "treatment_id", "patient_id"),
    widths={"result": 20},
    foreign_keys=(ForeignKey("physician_id", "physician", "physician_id", "fk_physician"),
                  ForeignKey("treatment_id", "treatment", "treatment_id", "fk_treatment"),
                  ForeignKey("patient_id", "patient", "patient_id", "fk_patient")),
    list_rules=(ListRule("chk_result", "result", TREATMENT_RESULTS),),
)
PATIENT_BED = TableSpec(
    "patient_bed",
    _schema(("patient_bed_id", L), ("bed_id", L), ("patient_id", L), ("start_date", TS), ("end_date", TS)),
    key=("patient_bed_id",), required=("patient_bed_id", "bed_id", "patient_id"),
    foreign_keys=(ForeignKey("bed_id", "bed", "bed_id", "fk_bed"),
                  ForeignKey("patient_id", "patient", "patient_id", "fk_patient")),
)
PATIENT_ADDRESS = TableSpec(
    "patient_address", _schema(("patient_id", L), ("address_id", L)),
    key=("patient_id", "address_id"), required=("patient_id", "address_id"),
    foreign_keys=(ForeignKey("patient_id", "patient", "patient_id", "fk_patient"),
                  ForeignKey("address_id", "address", "address_id", "fk_address")),
)
STAY_CHANGE = TableSpec(
    "stay_change",
    _schema(("change_id", L), ("statement_id", L), ("change_kind", S), ("patient_bed_id", L), ("bed_id", L),
            ("patient_id", L), ("start_date", TS), ("end_date", TS), ("changed_at", TS), ("received_at", TS)),
    key=("change_id",), required=("change_id", "statement_id", "change_kind", "patient_id", "changed_at"),
)

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (PATIENT, EXAMINATION, MEDICAL_CONDITION, CLINICAL_SYMPTOM, BED, ADDRESS, PHYSICIAN, TREATMENT,
                 PATIENT_EXAMINATION, ADMISSION, PATIENT_SYMPTOM, MEDICAL_HISTORY, TREATMENT_RESULT, PATIENT_BED,
                 PATIENT_ADDRESS, STAY_CHANGE)
}

# The stored form of medical_history keeps current_condition as ciphertext.
MEDICAL_HISTORY_STORED = _schema(("medical_condition_id", L), ("patient_id", L), ("start_date", D),
                                 ("end_date", D), ("current_condition", B))
