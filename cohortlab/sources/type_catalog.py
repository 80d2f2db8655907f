"""Cancer type catalog, loaded from a study-specific table or the standard defaults."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlab.runtime.bounded import local_table

# The 33 study codes in common use for tumour types, with their full names.
STANDARD_TYPES = {
    "ACC": "Adrenocortical carcinoma",
    "BLCA": "Bladder urothelial carcinoma",
    "BRCA": "Breast invasive carcinoma",
    "CESC": "Cervical squamous cell carcinoma and endocervical adenocarcinoma",
    "CHOL": "Cholangiocarcinoma",
    "COAD": "Colon adenocarcinoma",
    "DLBC": "Lymphoid neoplasm diffuse large B-cell lymphoma",
    "ESCA": "Esophageal carcinoma",
    "GBM": "Glioblastoma multiforme",
    "HNSC": "Head and neck squamous cell carcinoma",
    "KICH": "Kidney chromophobe",
    "KIRC": "Kidney renal clear cell carcinoma",
    "KIRP": "Kidney renal papillary cell carcinoma",
    "LAML": "Acute myeloid leukemia",
    "LGG": "Brain lower grade glioma",
    "LIHC": "Liver hepatocellular carcinoma",
    "LUAD": "Lung adenocarcinoma",
    "LUSC": "Lung squamous cell carcinoma",
    "MESO": "Mesothelioma",
    "OV": "Ovarian serous cystadenocarcinoma",
    "PAAD": "Pancreatic adenocarcinoma",
    "PCPG": "Pheochromocytoma and paraganglioma",
    "PRAD": "Prostate adenocarcinoma",
    "READ": "Rectum adenocarcinoma",
    "SARC": "Sarcoma",
    "SKCM": "Skin cutaneous melanoma",
    "STAD": "Stomach adenocarcinoma",
    "TGCT": "Testicular germ cell tumors",
    "THCA": "Thyroid carcinoma",
    "THYM": "Thymoma",
    "UCEC": "Uterine corpus endometrial carcinoma",
    "UCS": "Uterine carcinosarcoma",
    "UVM": "Uveal melanoma",
}

# Cancer type presets; each is a superset of the previous one.
FIVE_TYPES = ("BRCA", "KIRC", "COAD", "LUAD", "PRAD")
TEN_TYPES = (*FIVE_TYPES, "STAD", "LIHC", "THCA", "HNSC", "UCEC")
TWENTY_TYPES = (
    *TEN_TYPES,
    *("BLCA", "LUSC", "KIRP", "CESC", "ESCA", "PAAD", "SARC", "SKCM", "OV", "LGG"),
)
PRESETS = {
    "5": FIVE_TYPES,
    "10": TEN_TYPES,
    "20": TWENTY_TYPES,
    "33": tuple(STANDARD_TYPES),
    "all": tuple(STANDARD_TYPES),
}


def standard_codes() -> list[str]:
    """Return all standard codes, starting with those in the smaller presets."""
    return list(dict.fromkeys([*TWENTY_TYPES, *STANDARD_TYPES]))


def read_type_catalog(spark: SparkSession, path: str | None = None) -> DataFrame:
    """Read ``code, full_name, presets`` from Parquet, or use the standard types if no path is set."""
    if path is not None:
        return spark.read.parquet(path)
    rows = [
        (
            code,
            full_name,
            [preset for preset, codes in PRESETS.items() if code in codes],
        )
        for code, full_name in STANDARD_TYPES.items()
    ]
    return local_table(
        spark, rows, "code string, full_name string, presets array<string>"
    )
