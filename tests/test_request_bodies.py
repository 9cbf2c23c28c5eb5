"""Request bodies must be exactly one JSON object, and values must fit their column."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from wardline.functions import body as B
from wardline.functions.text import file_extension


@pytest.mark.parametrize("text,valid", [
    ('{"a":1}', True), (' {"a":{"b":[1]}} ', True), ("{}", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1', False), ("[1]", False), ("5", False), ("", False), (None, False),
])
def test_body_is_one_object(spark, text, valid):
    row = spark.createDataFrame([(text,)], "body string").select(B.is_object(B.parse(F.col("body"))).alias("ok")).first()
    assert row["ok"] is valid


def test_last_value_of_a_repeated_key_counts(spark):
    body = B.parse(F.lit('{"rating": 1, "rating": 4}'))
    assert spark.range(1).select(B.is_object(body), B.get(body, "rating", "int")).first()[:] == (True, 4)


@pytest.mark.parametrize("name,extension", [("..png", "png"), (".png", ""), ("a.JPG", "jpg"), ("a.b.png", "png"), ("png", ""), ("a.", "")])
def test_extension_of_a_file_name(spark, name, extension):
    assert spark.createDataFrame([(name,)], "n string").select(file_extension(F.col("n")).alias("e")).first()["e"] == extension
