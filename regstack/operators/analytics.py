"""Model-based analytics over the star schema: flow ranking and closure risk."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regstack import schemas
from regstack.functions import month_end
from regstack.operators.history import next_delivered, references
from regstack.operators.joins import stored

KEY = schemas.ESTABLISHMENT_KEY


def pagerank(
    edges: DataFrame,
    src: str,
    dst: str,
    weight: str,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_iter: int = 1000,
    steps_per_job: int = 10,
) -> DataFrame:
    """PageRank of a weighted directed graph by power iteration on DataFrames.

    score(v) = (1-d)/n + d * (sum over in-edges of score(a) * w(a,v)/out(a)
    + dangling mass / n), scores summing to 1.

    The random jump is modelled as one extra node: every node steps to it
    with probability 1-d (dangling nodes with probability 1) and it steps to
    every node with probability 1/n. The stationary distribution of that walk,
    restricted to the real nodes and renormalised, is exactly PageRank, and
    one step is a single join of the scores with the edge list followed by a
    sum per destination, with no global scalar inside a step. Several steps
    are chained per Spark job; between jobs the scores are checkpointed into
    the session's checkpoint folder and only their change reaches the driver.
    Iteration stops when the L1 change over one job falls below `tol`; with
    the walk contracting by about `damping` per step, the remaining error is
    then a quarter of `tol` or less.
    Edges grow by two per node, never by pairs of nodes.
    """
    from regstack.sources.tables import checkpoint_dir

    checkpoint_dir(edges.sparkSession)
    e = edges.groupBy(F.concat(F.lit("v"), F.col(src)).alias("_src"), F.concat(F.lit("v"), F.col(dst)).alias("_dst")).agg(
        F.sum(weight).cast("double").alias("_w")
    )
    out_w = e.groupBy("_src").agg(F.sum("_w").alias("_out"))
    nodes = e.select(F.col("_src").alias("node")).union(e.select(F.col("_dst").alias("node"))).distinct().checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("node"), F.lit(None).cast("double").alias("score"))
    jump = F.lit("j")
    steps = (
        e.join(out_w, "_src").select("_src", "_dst", (F.lit(damping) * F.col("_w") / F.col("_out")).alias("_p"))
        .unionByName(
            nodes.join(out_w.withColumnRenamed("_src", "node"), "node", "left").select(
                F.col("node").alias("_src"),
                jump.alias("_dst"),
                F.when(F.col("_out").isNull(), F.lit(1.0)).otherwise(F.lit(1.0 - damping)).alias("_p"),
            )
        )
        .unionByName(nodes.select(jump.alias("_src"), F.col("node").alias("_dst"), F.lit(1.0 / n).alias("_p")))
    )
    # Every step joins the scores with the edges, so compute those once.
    steps = stored(steps)
    ranks = nodes.select("node", F.lit(1.0 / (n + 1)).alias("score")).unionByName(
        nodes.limit(1).select(jump.alias("node"), F.lit(1.0 / (n + 1)).alias("score"))
    ).checkpoint()
    done = 0
    while done < max_iter:
        new = ranks
        for _ in range(steps_per_job):
            new = (
                new.join(steps, F.col("node") == F.col("_src"))
                .groupBy(F.col("_dst").alias("node"))
                .agg(F.sum(F.col("score") * F.col("_p")).alias("score"))
            )
        done += steps_per_job
        new = new.checkpoint()
        delta = (
            new.join(ranks.withColumnRenamed("score", "_old"), "node")
            .agg(F.sum(F.abs(F.col("score") - F.col("_old"))))
            .first()[0]
        )
        ranks = new
        if delta < tol:
            break
    else:
        raise RuntimeError(f"PageRank has not converged after {max_iter} steps")
    real = ranks.where(F.col("node") != jump)
    total = real.agg(F.sum("score")).first()[0]
    return real.select(F.substring("node", 2, 1 << 30).alias("node"), (F.col("score") / F.lit(total)).alias("score"))


def state_flow_rank(moves_fact: DataFrame) -> DataFrame:
    """States ranked by the stationary distribution of a walk over state-to-state moves."""
    state_moves = moves_fact.where(F.col("codigo_tipo_mudanca") == 1)
    scores = pagerank(state_moves, "uf_origem", "uf_destino", "quantidade_mudancas")
    from pyspark.sql import Window

    # One row per state: the ranking window runs over the node set only.
    w = Window.orderBy(F.desc("score"), F.asc("uf"))
    return scores.select(F.col("node").alias("uf"), "score").withColumn("rank", F.row_number().over(w).cast("int"))


# closure risk ---------------------------------------------------------------



def _snapshot_features(establishments: DataFrame) -> DataFrame:
    """Features of each active establishment key per snapshot (one row per key and snapshot)."""
    active = establishments.where(F.col("codigo_situacao_cadastral") == "02")
    est = active.groupBy(*KEY, "reference").agg(
        F.min(F.struct("codigo_cnae_primario", "data_inicio_atividade", "data_situacao_cadastral")).alias("_e")
    )
    end = month_end("reference")

    def years(d):
        return F.datediff(end, d) / F.lit(365.25)

    opening, status = years(F.col("_e.data_inicio_atividade")), years(F.col("_e.data_situacao_cadastral"))
    return est.select(
        *KEY,
        "reference",
        F.coalesce(F.substring("_e.codigo_cnae_primario", 1, 2), F.lit("")).alias("division"),
        F.coalesce(opening, F.lit(-1.0)).alias("opening_age"),
        F.coalesce(status, F.lit(-1.0)).alias("status_age"),
        (F.coalesce(opening, F.lit(99.0)) < 2).cast("double").alias("recent_opening"),
        (F.coalesce(status, F.lit(99.0)) < 1).cast("double").alias("recent_status"),
    )


def closure_examples(establishments: DataFrame, companies: DataFrame) -> tuple[DataFrame, DataFrame, list[str]]:
    """Labelled examples and features of every snapshot.

    Examples are active in a snapshot P that also holds their company, and
    labelled by the next delivered snapshot.
    """
    refs = references(establishments)
    features = _snapshot_features(establishments)
    outcome = establishments.groupBy(*KEY, F.col("reference").alias("_d")).agg(
        F.max(F.coalesce(F.col("codigo_situacao_cadastral").isin("08", "04"), F.lit(False)).cast("double")).alias(
            "label"
        )
    )
    examples = features.withColumn("_d", next_delivered(refs, F.col("reference"))).join(outcome, [*KEY, "_d"])
    examples = examples.join(companies.select("cnpj_basico", "reference"), ["cnpj_basico", "reference"], "left_semi")
    return examples, features, refs


_RATE_COLUMNS = ["division"]


def category_rates(train: DataFrame, columns: list[str], prior_weight: float = 200.0) -> dict[str, DataFrame]:
    """Smoothed label rate per category value, learned from training examples only.

    rate = (positives + prior * w) / (examples + w): rare values fall back to
    the overall rate. One small aggregate per column.
    """
    prior = train.agg(F.avg("label")).first()[0] or 0.0
    return {
        c: train.groupBy(c).agg(
            ((F.sum("label") + F.lit(prior * prior_weight)) / (F.count(F.lit(1)) + F.lit(prior_weight))).alias(f"{c}_rate")
        )
        for c in columns
    }


def with_rates(df: DataFrame, rates: dict[str, DataFrame], fallback: float) -> DataFrame:
    """Add each category's rate; a table of rates has one row per code (about 90 activity divisions)."""
    for c, r in rates.items():
        df = df.join(F.broadcast(r), c, "left").withColumn(f"{c}_rate", F.coalesce(f"{c}_rate", F.lit(fallback)))
    return df


def _fit(train: DataFrame):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prior = train.agg(F.avg("label")).first()[0] or 0.0
    rates = category_rates(train, _RATE_COLUMNS)
    inputs = ["opening_age", "status_age", *[f"{c}_rate" for c in _RATE_COLUMNS], "recent_opening", "recent_status"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features"),
            LogisticRegression(labelCol="label", featuresCol="features", regParam=0.01, maxIter=50),
        ]
    )
    model = pipeline.fit(with_rates(train, rates, prior))
    return lambda df: model.transform(with_rates(df, rates, prior))


def closure_risk_scores(establishments: DataFrame, companies: DataFrame) -> tuple[DataFrame, float | None]:
    """Probability that each active establishment of the newest snapshot is closed or unfit in the next.

    A logistic regression over opening and status-date recency and a smoothed
    closure rate of the activity division is fitted on every earlier snapshot
    pair;
    the last pair is held out first to measure the area under the ROC curve,
    then the model is refitted on all pairs to score the newest snapshot.
    Returns (scores, holdout AUC).
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.functions import vector_to_array

    from regstack.sources.tables import checkpoint_dir

    checkpoint_dir(establishments.sparkSession)
    examples, features, refs = closure_examples(establishments, companies)
    # Model fitting passes over the examples many times: materialise them once
    # in the shared checkpoint folder instead of re-deriving them from bronze.
    examples = examples.checkpoint()
    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    auc = None
    if len(refs) >= 3:
        held_p = refs[-2]
        train = examples.where(F.col("reference") < held_p)
        test = examples.where(F.col("reference") == held_p)
        auc = evaluator.evaluate(_fit(train)(test))
    model = _fit(examples)
    newest = features.where(F.col("reference") == refs[-1]) if refs else features
    scored = model(newest)
    return (
        scored.select(*KEY, vector_to_array("probability")[1].alias("score")),
        auc,
    )
