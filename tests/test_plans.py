"""Plan checks: the physical plans are the ones the design asks for."""

import datetime as dt

from vetload.plans.extracts import sales_extract
from vetload.plans.prepare import prepare_sales
from vetload.plans.reports import class_reports
from vetload.sources.tables import read_table, read_tables


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_plan(spark, small_dir):
    df = sales_extract(read_tables(spark, small_dir), as_of=dt.datetime(2027, 1, 1))
    plan = plan_text(df)
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PushedFilters: [IsNotNull(Data), GreaterThanOrEqual(Data,2023-01-01T00:00)" in plan
    assert plan.count("doc_line.parquet") == 1


def test_report_reads_the_fact_once(spark, small_dir):
    snap = read_table(spark, small_dir, "invoice_snapshot")
    plan = plan_text(class_reports(prepare_sales(snap)))
    assert plan.count("invoice_snapshot.parquet") == 1
    assert "PythonUDF" not in plan
    assert "ReadSchema: struct<Centro:string,DataCriacao:string,Secao:string,Familia:string>" in plan


def test_null_keys_are_spread_in_shuffle_joins(spark, small_dir):
    # with automatic broadcasts off (as for tables too big to broadcast) the lookup
    # joins shuffle on the key and the spread column together
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        df = sales_extract(read_tables(spark, small_dir), as_of=dt.datetime(2027, 1, 1))
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    for key in ("IdLinhaCarrinhoVendas", "NumeroCliente", "NumeroAnimal"):
        assert f"SortMergeJoin [{key}#" in plan
        line = next(ln for ln in plan.splitlines() if f"SortMergeJoin [{key}#" in ln)
        assert "__spread" in line.split("]")[0]


def test_top_products_keep_a_partial_top_n_before_the_shuffle(spark, small_dir):
    from vetload.plans.indicators import top_products_by_hours

    plan = plan_text(top_products_by_hours(prepare_sales(read_table(spark, small_dir, "invoice_snapshot"))))
    assert "WindowGroupLimit" in plan and ", Partial" in plan
    partial = next(i for i, ln in enumerate(plan.splitlines()) if "WindowGroupLimit" in ln and "Partial" in ln)
    assert any("Exchange" in ln for ln in plan.splitlines()[:partial])


def test_approx_profile_merges_sketches_in_two_levels(spark, small_dir):
    from vetload.operators.profiling import column_profile_approx

    plan = plan_text(column_profile_approx(read_table(spark, small_dir, "doc_line")))
    aggregates = [ln for ln in plan.splitlines() if "Aggregate(keys=" in ln]

    def keys(ln):
        return ln.split("keys=[", 1)[1].split("]", 1)[0]

    # each column reads itself only; its sketches are built per bucket of input partitions ...
    n_columns = len(read_table(spark, small_dir, "doc_line").columns)
    assert sum("partial_hll_sketch_agg" in ln and "bucket" in keys(ln) for ln in aggregates) == n_columns
    assert "ReadSchema: struct<Quantidade:decimal(12,3)>" in plan
    # ... and only then merged
    assert any("hll_union_agg" in ln and "bucket" not in keys(ln) for ln in aggregates)
    assert "Exchange hashpartitioning(bucket" in plan and "Generate" not in plan


def plan_nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from plan_nodes(children.apply(i))


def test_product_texts_do_not_travel_to_the_carts(spark, small_dir):
    plan = sales_extract(read_tables(spark, small_dir))._jdf.queryExecution().optimizedPlan()
    joins = [n for n in plan_nodes(plan) if n.nodeName() == "Join" and "CarrinhoCriacao" in n.right().output().mkString(",")]
    assert len(joins) == 1
    dealt = {column.split("#")[0] for column in joins[0].left().output().mkString(",").split(",")}
    assert "Quantidade" in dealt and not dealt & {"Produto", "CodProduto", "Secao", "Familia", "SubFamilia"}
