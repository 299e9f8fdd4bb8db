import os

import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="session")
def table(spark):
    """Makes a table from rows and a schema, with more columns whose names an operator may use itself."""
    def make(rows, schema):
        return spark.createDataFrame(rows, schema).withColumns({name: F.lit("x") for name in ("component", "id", "band", "score", "n", "seed", "digest")
                                                               if name not in schema.replace(",", " ").split()})
    return make


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
