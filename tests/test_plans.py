"""Plan checks: pruning reaches the scan, no Python in report plans, no cartesian products."""

from condoflow.plans import report_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_total_by_condominium_reads_only_needed_columns(spark, data_dir):
    plan = _plan(report_jobs.total_by_condominium(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<transacao_id:bigint,imovel_id:bigint,valor_transacao:decimal(15,2),recebido_em:timestamp_ntz>" in plan
    assert "morador_id" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan and "ArrowEvalPython" not in plan


def test_reports_aggregate_before_joining(spark, data_dir):
    plan = _plan(report_jobs.total_by_property_type(spark, f"{data_dir}/sf0.001"))
    # partial aggregation per property happens below the join with the properties
    assert plan.count("HashAggregate") >= 4
    assert "Python" not in plan


def test_hot_property_is_split_over_tasks(spark):
    # Made-up transactions, nearly all on property 1, with broadcasts off and low skew thresholds.
    from pyspark.sql import functions as F

    from condoflow.operators.joins import join_transaction_property

    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {key: spark.conf.get(key, None) for key in low}
    try:
        for key, value in low.items():
            spark.conf.set(key, value)
        rows = spark.range(60_000).select(
            F.col("id").alias("transacao_id"),
            F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id")).cast("long").alias("imovel_id"),
            F.lit(1).cast("long").alias("morador_id"),
            F.lit("2024-01-01").cast("date").alias("data_transacao"),
            F.col("id").cast("decimal(15,2)").alias("valor_transacao"),
            F.lit("2024-01-02").cast("timestamp_ntz").alias("recebido_em"),
        )
        properties = spark.range(60_000).selectExpr("id imovel_id", "'Casa' tipo", "id condominio_id", "cast(1 as decimal(15,2)) valor")
        joined = join_transaction_property(rows, properties)
        assert len(joined.collect()) == 60_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_current_transactions_are_sorted_once(spark, data_dir):
    from condoflow.operators.current import current_transactions

    plan = _plan(current_transactions(spark.read.parquet(f"{data_dir}/sf0.001/transacoes.parquet")))
    assert plan.count(" Sort [") == 1


def test_current_transactions_take_no_hash_table(spark, data_dir):
    from condoflow.operators.current import current_transactions

    rows = spark.read.parquet(f"{data_dir}/sf0.001/transacoes.parquet")
    plan = _plan(current_transactions(rows, "imovel_id", "morador_id", "valor_transacao"))
    assert "Aggregate" not in plan and plan.count(" Sort [") == 1
