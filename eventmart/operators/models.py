"""Models over staged events, trained and applied with Spark ML.

* ``propensity``        logistic regression on a session's first three events, scoring the
                        chance that the session ends in a purchase;
* ``recommend``         implicit-feedback matrix factorisation (ALS) of user x product
                        interactions, ten products per user;
* ``segment_users``     k-means over per-user activity features;
* ``channel_removal``   Markov-chain attribution of purchases to traffic sources by the
                        removal effect of each source.

Features are built with DataFrame aggregations; estimators are Spark ML's distributed ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions.columns import cents, null_if_empty
from eventmart.operators.components import absorbed
from eventmart.operators.ordered import in_buckets, neighbour_value
from eventmart.operators.staging import earliest
from eventmart.schema import ADD_TO_CART, PURCHASE, VIEW_ITEM
from eventmart.sources.lake import stored
from eventmart.session import new_run_dir, shared_dir

FIRST_EVENTS = 3
CATEGORICAL = ["source", "device", "browser", "step1", "step2", "step3"]


# ---------------------------------------------------------------- purchase propensity

def session_examples(staged: DataFrame) -> DataFrame:
    """One row per session: label (has a purchase) and features of its first three events.

    The first three events come from ``row_number() <= 3``, which Catalyst limits per task
    before the shuffle, so a long session ships three rows.
    """
    order = Window.partitionBy("session_id").orderBy("event_time", "event_id")
    firsts = (staged.withColumn("_pos", F.row_number().over(order)).filter(F.col("_pos") <= FIRST_EVENTS))
    feats = []
    for k in range(1, FIRST_EVENTS + 1):
        at = F.col("_pos") == k
        feats += [
            F.max(F.when(at, F.col("event_name"))).alias(f"step{k}"),
            F.max(F.when(at, F.coalesce(F.col("price").cast("double"), F.lit(0.0)))).alias(f"price{k}"),
            F.max(F.when(at, F.coalesce(F.col("quantity").cast("double"), F.lit(0.0)))).alias(f"quantity{k}"),
            F.max(F.when(at, F.col("cart_total").cast("double"))).alias(f"cart{k}"),
            F.max(F.when(at, F.col("product_id").isNotNull().cast("double"))).alias(f"has_product{k}"),
        ]
    first = firsts.groupBy("session_id").agg(
        F.min("event_time").alias("first_time"),
        F.count("*").cast("double").alias("first_events"),
        F.max(F.when(F.col("_pos") == 1, F.col("utm_source"))).alias("source"),
        F.max(F.when(F.col("_pos") == 1, F.col("device_category"))).alias("device"),
        F.max(F.when(F.col("_pos") == 1, F.col("os_browser"))).alias("browser"),
        *feats)
    labels = staged.groupBy("session_id").agg(F.max((F.col("event_name") == PURCHASE).cast("int")).alias("label"))
    examples = first.join(labels, "session_id")
    # Categories become feature names, which may not be empty: prefix every value.
    filled = {c: F.concat(F.lit("v:"), F.coalesce(F.col(c), F.lit("(null)"))) for c in CATEGORICAL}
    numeric = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in examples.columns
               if c.startswith(("price", "quantity", "cart", "has_product"))}
    return examples.withColumns({**filled, **numeric, "hour": F.hour("first_time").cast("double")})


def propensity_pipeline() -> Pipeline:
    indexed = [f"{c}_idx" for c in CATEGORICAL]
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    numeric = ["first_events", "hour"] + [f"{p}{k}" for k in range(1, FIRST_EVENTS + 1)
                                          for p in ("price", "quantity", "cart", "has_product")]
    return Pipeline(stages=[
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=encoded + numeric, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=20, regParam=0.01),
    ])


def propensity(staged: DataFrame, train_before: str) -> DataFrame:
    """Train on sessions starting before ``train_before`` (UTC) and score every other session.

    Output: session_id, label, score (probability of a purchase).
    """
    # One row per session; checkpointed so the fitting passes read it instead of re-staging.
    shared_dir(staged.sparkSession)
    examples = session_examples(staged).checkpoint(eager=True)
    cutoff = F.lit(train_before).cast("timestamp")
    train = examples.filter(F.col("first_time") < cutoff)
    # A fitted model holds its training session, which can't be sent to tasks once a query of that
    # session was observed. A model read from storage holds none.
    path = new_run_dir(staged.sparkSession, "propensity-model")
    propensity_pipeline().fit(train).save(path)
    scored = PipelineModel.load(path).transform(examples.filter(F.col("first_time") >= cutoff))
    return scored.select("session_id", F.col("label").cast("int"),
                         vector_to_array("probability")[1].alias("score"))


def area_under_roc(scored: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``label`` (ties count half), computed
    from per-score counts so only distinct scores are ranked."""
    per_score = scored.groupBy("score").agg(F.sum("label").alias("pos"), F.count("*").alias("n"))
    per_score = per_score.withColumn("neg", F.col("n") - F.col("pos"))
    below = Window.orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    totals = ranked.agg(F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("u"),
                        F.sum("pos").alias("p"), F.sum("neg").alias("q")).first()
    return float(totals.u) / (totals.p * totals.q) if totals.p and totals.q else float("nan")


# ---------------------------------------------------------------- recommendations

# Implicit feedback weight of each interaction.
INTERACTION_WEIGHTS = {VIEW_ITEM: 1.0, ADD_TO_CART: 3.0, PURCHASE: 5.0}


def dense_ids(keys: DataFrame, key: str, out: str) -> DataFrame:
    """Distinct ``key`` values with consecutive integer ids (for ALS), assigned in parallel.

    Each partition is sorted before numbering, so a partition recomputed after a lost
    executor numbers its keys the same way; the id table is then checkpointed to the shared
    folder, so training and the final lookup read the same ids.
    """
    distinct = keys.select(key).distinct().sortWithinPartitions(key)
    indexed = distinct.rdd.zipWithIndex().map(lambda pair: (pair[0][0], int(pair[1])))
    schema = T.StructType([distinct.schema[key], T.StructField(out, T.IntegerType(), False)])
    shared_dir(keys.sparkSession)
    return distinct.sparkSession.createDataFrame(indexed, schema).checkpoint(eager=True)


def interactions(staged: DataFrame) -> DataFrame:
    """Implicit rating per (user, product): weighted count of views, cart adds and purchases."""
    weight = F.lit(0.0)
    for name, w in INTERACTION_WEIGHTS.items():
        weight = F.when(F.col("event_name") == name, F.lit(w)).otherwise(weight)
    return (staged.filter(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()
                          & F.col("event_name").isin(*INTERACTION_WEIGHTS))
            .groupBy("user_id", "product_id").agg(F.sum(weight).alias("rating")))


def recommend(staged: DataFrame, top: int = 10, rank: int = 16, seed: int = 11) -> DataFrame:
    """Ten products per user by implicit ALS. Output: user_id, rank, product_id, score."""
    # One row per (user, product); checkpointed so id assignment, training and lookup share it.
    shared_dir(staged.sparkSession)
    ratings = interactions(staged).checkpoint(eager=True)
    users = dense_ids(ratings, "user_id", "_user")
    products = dense_ids(ratings, "product_id", "_product")
    coded = ratings.join(users, "user_id").join(products, "product_id")
    als = ALS(userCol="_user", itemCol="_product", ratingCol="rating", implicitPrefs=True, rank=rank,
              maxIter=10, regParam=0.05, alpha=10.0, seed=seed, coldStartStrategy="drop")
    model = als.fit(coded)
    recs = model.recommendForAllUsers(top).select("_user", F.posexplode("recommendations").alias("_pos", "_rec"))
    out = (recs.select("_user", (F.col("_pos") + 1).alias("rank"), F.col("_rec._product").alias("_product"),
                       F.col("_rec.rating").cast("double").alias("score"))
           .join(users, "_user").join(products, "_product"))
    return out.select("user_id", "rank", "product_id", "score")


# ---------------------------------------------------------------- segments

SEGMENT_FEATURES = ["sessions", "views", "carts", "purchases", "revenue"]


def _is(name: str):
    return F.col("event_name") == name


def user_activity(staged: DataFrame) -> DataFrame:
    """Per non-null user: sessions, views, cart adds, purchases and purchase revenue (cents)."""
    return (staged.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.countDistinct("session_id").cast("double").alias("sessions"),
        F.count_if(_is(VIEW_ITEM)).cast("double").alias("views"),
        F.count_if(_is(ADD_TO_CART)).cast("double").alias("carts"),
        F.count_if(_is(PURCHASE)).cast("double").alias("purchases"),
        F.coalesce(F.sum(F.when(_is(PURCHASE), cents("cart_total"))), F.lit(0)).cast("double").alias("revenue")))


def segment_users(staged: DataFrame, k: int = 4, seed: int = 5) -> DataFrame:
    """k-means segments over log-scaled, standardised activity. Output: user_id, segment, features."""
    shared_dir(staged.sparkSession)
    activity = user_activity(staged).checkpoint(eager=True)
    logged = activity.withColumns({f"_log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in SEGMENT_FEATURES})
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=[f"_log_{c}" for c in SEGMENT_FEATURES], outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="features", withMean=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment"),
    ])
    model = pipeline.fit(logged)
    return model.transform(logged).select("user_id", F.col("segment").cast("int"), *SEGMENT_FEATURES)


# ---------------------------------------------------------------- channel attribution

START, CONVERSION, NULL = "(start)", "(conversion)", "(null)"


def known_sources(user_history: DataFrame) -> DataFrame:
    """The traffic source on each user's open version; of several, the last in alphabetical order."""
    return (user_history.where("valid_to IS NULL AND user_id IS NOT NULL").groupBy("user_id")
            .agg(F.max(null_if_empty("utm_source")).alias("known_source")))


def user_paths(staged: DataFrame, user_history: DataFrame) -> DataFrame:
    """Transitions of users' journeys: start -> source of each session in time order -> conversion
    or null. Output: from_state, to_state, transitions.

    A journey ends with a session that has a purchase, and the next session starts a new one.
    Each further purchase of a session is a journey of that session alone, so conversions are
    purchases. Sessions after the last purchase end in null. A session without a source counts for
    the one that the user's open version names. Sessions are ordered within a user
    with the bucketed helpers, so a hot account is spread over tasks.
    """
    sessions = (staged.filter(F.col("user_id").isNotNull()).groupBy("user_id", "session_id").agg(
        earliest(["utm_source"]).alias("_first"), F.count_if(_is(PURCHASE)).alias("_bought"))
        .join(known_sources(user_history), "user_id", "left").select("user_id", "session_id", F.col("_first.event_time").alias("start"),
                F.struct(F.coalesce("_first.utm_source", "known_source", F.lit("(none)")).alias("source"), "_bought").alias("_session")))
    order = ["start", "session_id"]
    bucketed = in_buckets(sessions, "user_id", order)
    steps = neighbour_value(bucketed, "user_id", order, "_session", "_prev", step=-1)
    steps = neighbour_value(steps, "user_id", order, "_session", "_next", step=1)
    bought, source = F.col("_session._bought"), F.col("_session.source")
    follows = F.when(F.col("_prev._bought") == 0, F.col("_prev.source")).otherwise(F.lit(START))
    one = F.lit(1).cast("long")
    edges = F.array(
        F.struct(follows.alias("from_state"), source.alias("to_state"), one.alias("n")),
        F.struct(F.lit(START).alias("from_state"), source.alias("to_state"), (bought - 1).alias("n")),
        F.struct(source.alias("from_state"), F.lit(CONVERSION).alias("to_state"), bought.alias("n")),
        F.struct(source.alias("from_state"), F.lit(NULL).alias("to_state"), F.when((bought == 0) & F.col("_next").isNull(), one).alias("n")))
    return (steps.select(F.inline(edges)).where("n > 0").groupBy("from_state", "to_state").agg(F.sum("n").alias("transitions")))


def channel_removal(staged: DataFrame, user_history: DataFrame) -> DataFrame:
    """Removal effect of each traffic source and the purchases credited to it.

    The removal effect is the share of conversions lost when every journey through the source
    ends there. The chains without each source are followed together, with the source left out
    as a key. Output: source, removal_effect, attributed_conversions.
    """
    paths = stored(user_paths(staged, user_history), "user-paths")
    totals = paths.groupBy("from_state").agg(F.sum("transitions").alias("_all"))
    shares = paths.join(totals, "from_state").where(F.col("to_state") != NULL).select(
        "from_state", "to_state", (F.col("transitions") / F.col("_all")).alias("share"))
    sources = totals.where(F.col("from_state") != START).select(F.col("from_state").alias("removed"))
    kept = sources.union(sources.sparkSession.sql("SELECT ''")).join(
        shares, (F.col("removed") != F.col("from_state")) & (F.col("removed") != F.col("to_state")))
    chances = absorbed(kept, CONVERSION, keys=("removed",)).where(F.col("from_state") == START).select("removed", "chance")
    base = F.lit(chances.where("removed = ''").agg(F.max("chance")).first()[0] or 0.0)
    effects = sources.join(chances, "removed", "left").select(
        F.col("removed").alias("source"), F.when(base > 0, 1.0 - F.coalesce("chance", F.lit(0.0)) / base).otherwise(0.0).alias("removal_effect"))
    total = effects.agg(F.sum("removal_effect")).first()[0] or 0.0
    conversions = paths.where(F.col("to_state") == CONVERSION).agg(F.sum("transitions")).first()[0] or 0
    return effects.withColumn("attributed_conversions", F.col("removal_effect") * (conversions / total if total else 0.0))
