import pytest
from pyspark.sql import functions as F

# Invented texts with unusual shapes: missing, empty, very long, repeated and nearly repeated ones.
WORDS = [f"w{i % 97}x{i}" for i in range(400)]
ODD_ROWS = [
    (900001, None, "en", "srcA", 0),
    (900002, "", "en", None, 0),
    (900003, " \n\t ", None, "srcA", 4),
    (900004, "one", "en", "", 3),
    (900005, "Same  text\there", "en", "srcA", 15),
    (900006, "Same text here", "en", None, 14),
    (900006, "Same text here", "en", None, 14),
    (None, "Same text here", "en", "srcB", 14),
    (None, None, None, None, None),
    (900007, " ".join(WORDS), "en", "srcB", 1),
    (900008, " ".join(WORDS[:390] + ["other"] * 10), "en", "srcB", 1),
    (900009, " ".join(WORDS).upper(), "en", "srcB", 1),
    (900010, "long " * 30_000 + "end", "en", "srcB", 150_003),
    (900011, "mail a.b@c.d.@e.f or +1 (017) 555-7713, x@y, 10.0.0.256 1.2.3.4.5.6.7.8", "en", "srcB", 1),
    (900012, "4111 1111 1111 1111 and 4111-1111-1111-1112; 0000.1.2.3", "en", "srcB", 1),
    (900013, "Token: 'abcdefgh' password: token: abcdefghij API_KEY=short " + "ab12" * 10 + " AKIAAKIA12345678", "en", "", 1),
    (900014, "é" * 50 + "\U0001f600 ü@x.de é\n\né  \n a\x1cb c", "de", "", 1),
]


@pytest.fixture(scope="session")
def docs(spark, data_dir):
    """The smallest document table, odd rows, and a column whose name operators use themselves."""
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    odd = spark.createDataFrame(ODD_ROWS, table.schema)
    path = f"{spark.sparkContext.getCheckpointDir()}/documents-with-odd-rows"
    table.unionByName(odd).withColumn("size", F.lit("x")).withColumn("score", F.lit("y")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def rows(docs):
    return [(r.doc_id, r.text, r.source) for r in docs.collect()]


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
