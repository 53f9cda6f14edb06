"""Hot and NULL keys are spread over tasks, and the join result is unchanged."""

import pytest
from pyspark.sql import functions as F

from helpers import bag
from vetload.operators.joins import hot_keys, join_animal_roles, join_lookups, left_join_salted

N = 30_000


def skewed(spark):
    # made-up documents: a third carry client 1, a tenth no client, the rest many clients
    return spark.range(N).select(
        F.col("id").alias("Id"),
        F.when(F.col("id") % 3 == 0, F.lit(1))
         .when(F.col("id") % 10 == 1, F.lit(None))
         .otherwise(F.col("id") % 997 + 2).cast("long").alias("NumeroCliente"))


def test_hot_key_is_found(spark):
    hot = hot_keys(skewed(spark), ["NumeroCliente"], fraction=0.05, min_count=50)
    assert hot["NumeroCliente"] == [1]
    # a table too small to matter has no hot keys
    assert hot_keys(skewed(spark).limit(500), ["NumeroCliente"]) == {"NumeroCliente": []}


@pytest.fixture
def shuffle_joins(spark):
    """Joins run as planned: no automatic broadcasts and no adaptive changes."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold",
            "spark.sql.adaptive.enabled")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1" if "Threshold" in k else "false")
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def tasks_with(joined, condition):
    return joined.where(condition).select(F.spark_partition_id()).distinct().count()


def test_salted_join_equals_plain_join_and_spreads(spark, shuffle_joins):
    docs = skewed(spark)
    clients = spark.range(1, 1000).select(F.col("id").alias("NumeroCliente"), (F.col("id") * 10).alias("CEP"))
    salted = left_join_salted(docs, clients, "NumeroCliente", "NumeroCliente", hot=[1], buckets=16, spread_by=["Id"])
    plain = docs.join(clients, "NumeroCliente", "left")
    assert bag(salted.select("Id", "NumeroCliente", "CEP").collect()) == \
        bag(plain.select("Id", "NumeroCliente", "CEP").collect())
    assert tasks_with(salted, "NumeroCliente = 1") > 1 and tasks_with(salted, "NumeroCliente IS NULL") > 1


def test_one_sketch_for_several_columns(spark):
    both = skewed(spark).withColumn("text", F.when(F.col("Id") % 4 == 0, "common").otherwise(F.col("Id").cast("string")))
    assert hot_keys(both, ["NumeroCliente", "text"], fraction=1.0, min_count=50) == {"NumeroCliente": [1], "text": ["common"]}


def test_client_lookup_spreads_the_walk_in_client(spark, shuffle_joins):
    docs = skewed(spark).withColumn("IdEmpresa", F.lit(1).cast("long"))
    company = spark.createDataFrame([(1, "RB")], "Id long, Sigla string")
    clients = spark.range(1, 1000).selectExpr("id AS Numero", "string(id) AS CEP", "'x' AS BairroMorada")
    joined = join_lookups(docs, company, clients, hot=[1])
    assert tasks_with(joined, "NumeroCliente = 1") > 1 and tasks_with(joined, "NumeroCliente IS NULL") > 1
    assert joined.where("CepCliente = '1' AND Centro = 'RB'").count() == N // 3 and joined.count() == N


def test_animal_lookups_spread_common_and_missing_animals(spark, shuffle_joins):
    lines = skewed(spark).selectExpr("Id", "NumeroCliente AS NumeroAnimal", "NumeroCliente + 500 AS NumeroAnimalLinha")
    animals = spark.range(1, 1000).selectExpr("id AS Numero")
    joined = join_animal_roles(lines, animals, hot={"NumeroAnimal": [1], "NumeroAnimalLinha": [501]})
    assert tasks_with(joined, "NumeroAnimalLinha = 501") > 1 and tasks_with(joined, "NumeroAnimalLinha IS NULL") > 1
    found = joined.selectExpr("count(*)", "count(AnimalDocumento)", "count(AnimalLinha)", "bool_and(AnimalLinha <= 999)").first()
    assert found[0] == N and found[1] == lines.where("NumeroAnimal < 1000").count() and found[3]
    assert found[2] == lines.where("NumeroAnimalLinha < 1000").count()
