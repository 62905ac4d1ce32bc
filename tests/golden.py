"""A hand-made returns file covering every status and recovery step.

All rows are made up for the tests.  The region list holds Umbria, Sicilia and
Lazio (in mixed case, as a registry would list them) plus Valle d'Aosta added
by hand; unknown regions fall back to SICILIA.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyclean.sources.registry import reference_regions
from tallyclean.spec import FIELDS

FALLBACK = "SICILIA"
HAND_ADDED = ("VALLE D'AOSTA",)
HEADER = "DESCREGIONE;DESCPROVINCIA;DESCCOMUNE;ELETTORI;ELETTORI_M;VOTANTI;VOTANTI_M;NUMVOTISI;NUMVOTINO;NUMVOTIBIANCHI;NUMVOTINONVALIDI;NUMVOTICONTESTATI"
LINES = [
    "UMBRIA  ;TERNI  ;T01  ;1000;480;700;350;300;390;5;4;1",
    "UMBRIA;TERNI;T02;2000;980;1300;640;600;700;0;0;0",
    "UMBRIA;TERNI;T03;500;240;300;150;100;999999;2;1;0",
    "UMBRIA;TERNI;T04;8x00;390;500;250;200;295;3;2;0",
    "UMBRIA;TERNI;T05;;300;401;200;150;247;2;2;0",
    "UMBRIA;TERNI;T06;910;;600;300;250;345;3;2;0",
    "SICILIA;ENNA;T07;3000;1400;1600;800;500;1050;30;19;1",
    "SICLIA;ENNA;T08;1000;500;600;310;200;390;6;4;0",
    "SICILIA;ENNA;   ;400;190;200;100;80;118;1;1;0",
    "SICILIA;ENNA;T10;700;340;n.d.;200;150;245;3;2;0",
    "SICILIA;ENNA;T11;600;290;350;0;120;226;2;2;0",
    "SICILIA;ENNA;T12;300;150;0;0;0;0;0;0;0",
    "SICILIA;ENNA;T13;200;100;0;60;50;70;0;0;0",
    "VALLE D'AOSTA;AOSTA;T14;1000;500;800;400;375;400;25;0;0",
    "VALLE D'AOSTA;AOSTA;T15;50;25;30;15;0;30;0;0;0",
    "VALLE D'AOSTA;AOSTA;T16;100;50;60;30;25;35;;0;0",
    "UMBRIA;PERUGIA;T17;;100;150;70;60;88;1;1;0",
    "UMBRIA;TERNI;T18;;;301;0;101;198;1;1;0",
]
STATUSES = [
    "clean", "clean", "checksum", "dirty", "dirty", "dirty", "clean", "clean", "clean",
    "dirty", "zero", "zero", "checksum", "clean", "zero", "missing", "dirty", "dirty",
]


def returns(spark: SparkSession) -> DataFrame:
    rows = []
    for i, line in enumerate(LINES, start=1):
        cells = [c if c != "" else None for c in line.split(";")]
        rows.append((i, *cells))
    schema = "row_id long, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(rows, schema)


def lines(spark: SparkSession) -> DataFrame:
    rows = [(0, "golden.csv", HEADER)] + [(i, "golden.csv", line) for i, line in enumerate(LINES, start=1)]
    return spark.createDataFrame(rows, "line_id long, file_name string, line string")


def registry(spark: SparkSession) -> DataFrame:
    records = [(1, "Umbria", None, None), (2, "Sicilia", None, None), (3, "SICILIA", None, None), (4, "Lazio", None, None)]
    page = {"records": [dict(zip(("rec_id", "region", "province", "town"), r, strict=True)) for r in records], "total": 4}
    schema = (
        "page_id int, result struct<records: array<struct<rec_id: bigint, region: string, "
        "province: string, town: string>>, total: int>"
    )
    return spark.createDataFrame([(1, page)], schema)


def regions(spark: SparkSession) -> DataFrame:
    return reference_regions(registry(spark), HAND_ADDED)
