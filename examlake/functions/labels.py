"""Map category codes to report labels."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report labels for the age band codes (tp_faixa_etaria).
AGE_BAND_LABELS = {
    "1": "Menor de 17 anos",
    "2": "17 anos",
    "3": "18 anos",
    "4": "19 anos",
    "5": "20 anos",
    "6": "21 anos",
    "7": "22 anos",
    "8": "23 anos",
    "9": "24 anos",
    "10": "25 anos",
    "11": "Entre 26 e 30 anos",
    "12": "Entre 31 e 35 anos",
    "13": "Entre 36 e 40 anos",
    "14": "Entre 41 e 45 anos",
    "15": "Entre 46 e 50 anos",
    "16": "Entre 51 e 55 anos",
    "17": "Entre 56 e 60 anos",
    "18": "Entre 61 e 65 anos",
    "19": "Entre 66 e 70 anos",
    "20": "Maior 70",
}

# Report labels for the school type codes (tp_escola).
SCHOOL_TYPE_LABELS = {"1": "Não Respondeu", "2": "Pública", "3": "Privada"}


def recode(name: str, labels: Mapping[str, str]) -> Column:
    """Map codes to labels by exact string match. Unmapped codes and nulls pass through."""
    # Use one JSON literal, which Spark constant-folds into a map, to avoid a JVM call per entry.
    mapping = F.from_json(F.lit(json.dumps(dict(labels))), "map<string, string>")
    code = F.col(name).cast("string")
    return F.coalesce(F.try_element_at(mapping, code), code)
