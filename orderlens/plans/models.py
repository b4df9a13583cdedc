"""Thresholds, classifiers and customer segments, trained with Spark ML.

Training and scoring run as distributed Spark jobs (MLlib's logistic
regression and k-means iterate over cached-free DataFrames); features are
built with built-in expressions, and no rows are collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import order_total
from orderlens.functions.predicates import is_approved, is_declined, is_declined_legitimate
from orderlens.functions.timeutil import parse_feed_time, seconds_between, utc_instant
from orderlens.operators.sequence import day_bucket, ordered_scan
from orderlens.runtime import checkpoint_root
from orderlens.sources.schemas import PAYMENT_COLUMNS

# Attempts processed before this instant train the models; later ones are scored.
DEFAULT_SPLIT = "2025-07-01T00:00:00"
SCORE_BUCKETS = 1000
SEGMENTS = 4
SEED = 7


def fraud_score_best_threshold(payments: DataFrame) -> DataFrame:
    """The score threshold whose rule ``score >= t`` best reproduces the fraud flag (F1).

    Candidates are the distinct scores.  Counts per distinct score are a
    partial aggregation; the running counts come from a bucketed scan over the
    score histogram (buckets of 1/1000 of the score range), so no task ever
    holds more than one bucket of distinct scores.  Ties go to the smallest t.
    """
    flag = F.col("avaliacao_fraude.fraude")
    score = F.col("avaliacao_fraude.score")
    labelled = payments.where(flag.isNotNull() & score.isNotNull()).select(score.alias("t"), flag.alias("y"))
    hist = labelled.groupBy("t").agg(
        F.count_if(F.col("y")).cast("long").alias("pos"), F.count_if(~F.col("y")).cast("long").alias("neg")
    )
    scanned = ordered_scan(hist, [], ["t"], F.floor(F.col("t") * SCORE_BUCKETS), running=["pos", "neg"], totals=True)
    # Rows scoring at least t: everything minus the rows strictly below t.
    c = scanned.withColumnRenamed("_all_pos", "P").withColumnRenamed("_all_neg", "N")
    tp = F.col("P") - (F.col("_run_pos") - F.col("pos"))
    fp = F.col("N") - (F.col("_run_neg") - F.col("neg"))
    fn = F.col("P") - tp
    cand = c.select(F.col("t"), tp.alias("tp"), fp.alias("fp"), fn.alias("fn"))
    cand = cand.withColumn("f1", F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")))
    best = cand.agg(F.max(F.struct(F.col("f1"), (-F.col("t")).alias("_neg_t"), "t", "tp", "fp", "fn")).alias("b"))
    return best.select(
        F.col("b.t").alias("limiar"),
        F.col("b.f1").cast("double").alias("f1"),
        F.try_divide(F.col("b.tp"), F.col("b.tp") + F.col("b.fp")).cast("double").alias("precisao"),
        F.try_divide(F.col("b.tp"), F.col("b.tp") + F.col("b.fn")).cast("double").alias("revocacao"),
        F.col("b.tp").alias("tp"),
        F.col("b.fp").alias("fp"),
        F.col("b.fn").alias("fn"),
    ).where(F.col("limiar").isNotNull())


def _materialized(df: DataFrame) -> DataFrame:
    """Write a feature frame once to the shared checkpoint folder and read it from there.

    Fitting a pipeline makes several passes (indexing, scaling, the iterative
    fit, scoring); without this each pass would recompute the features from
    the feeds.  ``checkpoint`` also cuts the lineage, so a lost executor
    recomputes from the written features, not from the raw tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _training_rows(df: DataFrame, split: str) -> DataFrame:
    """The training rows, or a clear error when there are none."""
    if df.isEmpty():
        raise ValueError(f"no labelled attempts processed before {split}: nothing to train on")
    return df


def _method_key() -> F.Column:
    return F.coalesce(F.upper(F.trim(F.col("forma_pagamento"))), F.lit("?"))


def _payment_features(payments: DataFrame) -> DataFrame:
    score = F.col("avaliacao_fraude.score")
    t = parse_feed_time("data_processamento")
    amount = F.col("valor_pagamento")
    return payments.select(
        "*",
        t.alias("_t"),
        _method_key().alias("_method"),
        F.coalesce(score, F.lit(-1.0)).alias("_score"),
        score.isNull().cast("double").alias("_no_score"),
        F.log1p(F.abs(F.coalesce(amount, F.lit(0.0)))).alias("_log_amount"),
        (F.coalesce(amount, F.lit(0.0)) < 0).cast("double").alias("_negative"),
        F.coalesce(F.col("status").cast("double"), F.lit(0.5)).alias("_status"),
        (F.unix_seconds(t) % 86400 / 3600.0).alias("_hour"),
    )


def _classifier(features: list[str], label: str) -> Pipeline:
    indexer = StringIndexer(inputCol="_method", outputCol="_method_ix", handleInvalid="keep")
    onehot = OneHotEncoder(inputCols=["_method_ix"], outputCols=["_method_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[*features, "_method_vec"], outputCol="_features", handleInvalid="keep")
    model = LogisticRegression(featuresCol="_features", labelCol=label, maxIter=50, regParam=0.001)
    return Pipeline(stages=[indexer, onehot, assembler, model])


def fraud_flag_model(payments: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Probability that an attempt is flagged fraudulent, learned on older attempts.

    Labelled rows have a fraud flag and a parseable processing time.  Rows
    processed before ``split`` train a logistic regression on score, amount,
    method and status; every labelled row from ``split`` on is scored.
    """
    f = _payment_features(payments).where(F.col("avaliacao_fraude.fraude").isNotNull() & F.col("_t").isNotNull())
    f = _materialized(f.withColumn("_y", F.col("avaliacao_fraude.fraude").cast("double")))
    cut = utc_instant(split)
    pipe = _classifier(["_score", "_no_score", "_log_amount", "_negative", "_status"], "_y")
    fitted = pipe.fit(_training_rows(f.where(F.col("_t") < cut), split))
    scored = fitted.transform(f.where(F.col("_t") >= cut))
    return scored.select(
        "id_pedido",
        "data_processamento",
        F.col("avaliacao_fraude.fraude").alias("fraude"),
        vector_to_array("probability")[1].alias("probabilidade"),
    )


def approval_propensity_model(payments: DataFrame, current: DataFrame, split: str = DEFAULT_SPLIT) -> DataFrame:
    """Chance that an attempt is approved, from method, amount, time and order features.

    Attempts with a known status and a parseable time are joined to their
    current order (state, total, quantity, time since creation) and numbered
    within their order id by a skew-safe bucketed scan (retry number, whether
    the previous attempt was declined).  Attempts before ``split`` train a
    logistic regression and later ones are scored.  Output: id, processing
    time, method, actual status and ``probabilidade_aprovacao``.
    """
    p = _payment_features(payments).where(F.col("status").isNotNull() & F.col("_t").isNotNull())
    p = p.withColumn("_flag", F.coalesce(F.col("avaliacao_fraude.fraude").cast("double"), F.lit(0.5)))
    p = p.withColumn("_seq", F.xxhash64(*PAYMENT_COLUMNS, "arquivo"))
    o = current.select(
        F.col("ID_PEDIDO").alias("_oid"),
        F.col("DATA_CRIACAO").alias("_created"),
        order_total().alias("_total"),
        F.col("QUANTIDADE").cast("double").alias("_qty"),
    )
    j = p.join(o, p["id_pedido"] == o["_oid"], "left")
    # Attempts without an order id share one placeholder key; the bucketed
    # scan keeps even that large group to a day per task.
    j = j.withColumn("_kid", F.coalesce(F.col("id_pedido"), F.lit("")))
    j = ordered_scan(j, ["_kid"], ["_t", "_seq"], day_bucket("_t"), carry=["status"])
    delay = seconds_between("_created", "_t") / 3600.0
    ratio = F.coalesce(F.col("valor_pagamento") / F.when(F.col("_total") != 0, F.col("_total")), F.lit(1.0))
    j = j.select(
        "*",
        F.col("_oid").isNull().cast("double").alias("_no_order"),
        F.log1p(F.abs(F.coalesce(F.col("_total"), F.lit(0.0)))).alias("_log_total"),
        F.coalesce(F.col("_qty"), F.lit(0.0)).alias("_qty0"),
        F.log1p(F.greatest(F.coalesce(delay, F.lit(0.0)), F.lit(0.0))).alias("_log_delay"),
        F.least(F.greatest(ratio, F.lit(-5.0)), F.lit(5.0)).alias("_ratio"),
        F.log(F.col("_pos").cast("double")).alias("_log_pos"),
        (F.col("_prev_status") == F.lit(False)).cast("double").alias("_after_decline"),
        # The risk score acts on approval like a step, not a line: indicator bands.
        *[(F.col("_score") >= t).cast("double").alias(f"_score_ge_{int(t * 10)}") for t in (0.6, 0.7, 0.8, 0.9)],
        F.col("status").cast("double").alias("_y"),
    ).fillna(0.0, subset=["_after_decline"])
    features = [
        "_score", "_no_score", "_flag", "_log_amount", "_negative", "_hour", "_no_order",
        "_log_total", "_qty0", "_log_delay", "_ratio", "_log_pos", "_after_decline",
        "_score_ge_6", "_score_ge_7", "_score_ge_8", "_score_ge_9",
    ]
    j = _materialized(j)
    cut = utc_instant(split)
    fitted = _classifier(features, "_y").fit(_training_rows(j.where(F.col("_t") < cut), split))
    scored = fitted.transform(j.where(F.col("_t") >= cut))
    return scored.select(
        "id_pedido",
        "data_processamento",
        "forma_pagamento",
        "status",
        vector_to_array("probability")[1].alias("probabilidade_aprovacao"),
    )


def customer_features(current: DataFrame, payments: DataFrame) -> DataFrame:
    """Per customer: spend, order count, method mix and decline history."""
    o = current.where(F.col("ID_CLIENTE").isNotNull()).select("ID_PEDIDO", "ID_CLIENTE", order_total().alias("_total"))
    per_order = (
        payments.where(F.col("id_pedido").isNotNull())
        .groupBy("id_pedido")
        .agg(
            F.count(F.lit(1)).alias("_att"),
            F.count_if(F.coalesce(is_declined(), F.lit(False))).alias("_dec"),
            F.count_if(F.coalesce(is_declined_legitimate(), F.lit(False))).alias("_legit"),
            F.count_if(_method_key() == "PIX").alias("_pix"),
            F.count_if(_method_key().startswith("CART")).alias("_card"),
            F.count_if(_method_key() == "BOLETO").alias("_boleto"),
            F.count_if(F.coalesce(is_approved(), F.lit(False))).alias("_ok"),
        )
    )
    j = o.join(per_order, o["ID_PEDIDO"] == per_order["id_pedido"], "left")
    g = j.groupBy("ID_CLIENTE").agg(
        F.count(F.lit(1)).alias("pedidos"),
        F.coalesce(F.sum("_total"), F.lit(0.0)).alias("valor"),
        F.coalesce(F.sum("_att"), F.lit(0)).alias("tentativas"),
        F.coalesce(F.sum("_dec"), F.lit(0)).alias("recusas"),
        F.coalesce(F.sum("_legit"), F.lit(0)).alias("recusas_legitimas"),
        F.coalesce(F.sum("_pix"), F.lit(0)).alias("_pix"),
        F.coalesce(F.sum("_card"), F.lit(0)).alias("_card"),
        F.coalesce(F.sum("_boleto"), F.lit(0)).alias("_boleto"),
    )
    att = F.greatest(F.col("tentativas"), F.lit(1))
    return g.select(
        "ID_CLIENTE",
        "pedidos",
        "valor",
        "tentativas",
        "recusas",
        "recusas_legitimas",
        (F.col("_pix") / att).alias("share_pix"),
        (F.col("_card") / att).alias("share_cartao"),
        (F.col("_boleto") / att).alias("share_boleto"),
        (F.col("recusas") / att).alias("taxa_recusa"),
    )


def customer_segments(current: DataFrame, payments: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> DataFrame:
    """Cluster customers into ``k`` segments with k-means on standardised features.

    Spend and counts enter on a log scale; method shares and the decline rate
    as they are.  Output: the customer features plus ``segmento`` (0..k-1).
    """
    feats = _materialized(customer_features(current, payments))
    x = feats.select(
        "*",
        F.log1p(F.greatest(F.col("valor"), F.lit(0.0))).alias("_lv"),
        F.log1p(F.col("pedidos")).alias("_lp"),
        F.log1p(F.col("recusas_legitimas")).alias("_lr"),
    )
    cols = ["_lv", "_lp", "_lr", "share_pix", "share_cartao", "share_boleto", "taxa_recusa"]
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segmento", k=k, seed=seed, maxIter=30),
        ]
    )
    if x.isEmpty():
        raise ValueError("no customer with a current order: nothing to segment")
    model = pipe.fit(x)
    return model.transform(x).select(*feats.columns, F.col("segmento").cast("int").alias("segmento"))
