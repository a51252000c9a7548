"""CSV export reading and the scores and profile sinks."""

import os
import tempfile

import pytest

from typica.operators.profile import empty_profile
from typica.sources.csv import (
    read_activity_csv, read_profile_csv, read_scores_csv, write_profile_csv, write_scores_csv)

# A made-up activity export.
EXPORT = """Date,f1,f2,f3
2024-01-01,1,5,-50
2024-01-02,2,5,10
2024-01-03,3,5,11
2024-01-04,4,5,12
2024-01-05,10,5,13
2024-01-06,17,9,14.5
"""


def write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "export.csv"), "w") as f:
        f.write(text)
    return folder


def test_export_reads_with_text_key_and_numeric_features(spark):
    df = read_activity_csv(spark, write(EXPORT))
    types = dict(df.dtypes)
    assert types == {"Date": "string", "f1": "int", "f2": "int", "f3": "double"}
    assert df.count() == 6 and df.first()["Date"] == "2024-01-01"


def test_non_numeric_feature_fails(spark):
    with pytest.raises(TypeError):
        read_activity_csv(spark, write("Date,f1,label\n2024-01-01,1,a\n2024-01-02,2,b\n"))


def test_scores_and_profile_sinks_round_trip(spark):
    scores = spark.createDataFrame([("2024-01-01", 7, [0.1, -2.0]), ("2024-01-02", 8, [1e-17, 3.5])],
                                   "Date string, emp_id bigint, scores array<double>")
    folder = tempfile.mkdtemp(prefix="sink-")
    write_scores_csv(scores, f"{folder}/scores", ["Date", "emp_id"], 2)
    back = {r["emp_id"]: (r["PC1"], r["PC2"]) for r in read_scores_csv(spark, f"{folder}/scores",
                                                                          "Date string, emp_id bigint", 2).collect()}
    assert back == {7: (0.1, -2.0), 8: (1e-17, 3.5)}
    write_profile_csv(empty_profile(spark), f"{folder}/profile")
    assert read_profile_csv(spark, f"{folder}/profile").count() == 0
