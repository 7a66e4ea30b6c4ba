"""Social-media corpus jobs: cleaning nine CSV shards into one post table,
then counts, activity, duplicates, correlations and category models.

Every field of ``tweets`` except the id is text as read from the shards.
Some rows slid one column to the right from ``region`` on; they are found
because their follower counts are no longer plain digits. The same post can
arrive more than once, also in another shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions import category_score, digits_only, indicator, parse_month_day_year
from tessera.operators.core import competition_rank, latest_per_key, section_rows
from tessera.operators.models import assemble, class_report, fit_ols
from tessera.session import load_table, output_path, write_table

# Score of each account category, as used for the category regression.
CATEGORY_SCORES = {"RightTroll": 6, "Fearmonger": 5, "NonEnglish": 4, "HashtagGamer": 4,
                   "NewsFeed": 3, "Commercial": 2, "LeftTroll": 1}
CATEGORY_CLASSES = ("RightTroll", "Fearmonger", "NonEnglish", "HashtagGamer", "NewsFeed",
                    "Commercial", "LeftTroll")
FEATURES = ("region", "language", "account_type", "following", "followers", "updates", "retweet",
            "account_category")
RAW_COLUMNS = ("tweet_id", "source_file", "external_author_id", "author", "content", "region",
               "language", "publish_date", "harvested_date", "following", "followers", "updates",
               "post_type", "account_type", "retweet", "account_category", "article_url")
POST_COLUMNS = ("tweet_id", "source_file", "author", "external_author_id", "content", "region",
                "language", "publish_time", "year", "month", "following", "followers", "updates",
                "post_type", "account_type", "retweet", "account_category")
HASHTAG = r"#[\p{L}\p{N}]+"


def valid_rows(tweets: DataFrame) -> DataFrame:
    """True when the three count columns are plain digits (no slid columns)
    and fit into 64 bits."""
    return reduce(Column.__and__, [digits_only(F.col(c)) & F.col(c).try_cast("long").isNotNull()
                                   for c in ("following", "followers", "updates")])


def clean_posts(tweets: DataFrame, keep_raw_dates: bool = False,
                columns: Sequence[str] = POST_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """(posts, rejected rows): one post per id among valid rows, taken whole
    from its row in the smallest shard name, with dates and counts typed.

    Only what the asked ``columns`` need is read, sorted and shuffled; the
    text is most of a post."""
    ok = tweets.withColumn("_ok", valid_rows(tweets))
    rejected = ok.where(~F.col("_ok")).drop("_ok")
    needed = {"publish_date" if c in ("publish_time", "year", "month") else c for c in columns}
    needed |= {"publish_date", "harvested_date"} if keep_raw_dates else set()
    rest = [c for c in RAW_COLUMNS if c in needed and c not in ("tweet_id", "source_file")]
    first = latest_per_key(ok.where("_ok"), ["tweet_id"], ["source_file"], rest, smallest=True)
    t = parse_month_day_year(F.col("publish_date"))
    typed = {"publish_time": t, "year": F.year(t), "month": F.month(t),
             "retweet": F.col("retweet").try_cast("int"),
             **{c: F.col(c).cast("long") for c in ("following", "followers", "updates")}}
    posts = first.select(
        *[typed.get(c, F.col(c)).alias(c) for c in POST_COLUMNS if c in columns],
        *(["publish_date", "harvested_date"] if keep_raw_dates else []))
    return posts, rejected


def posts(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Clean posts with the given columns, or with all."""
    return clean_posts(load_table(spark, data_dir, "tweets"), columns=columns or POST_COLUMNS)[0]


def ingest_tweets(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The clean post table, written; rows with slid columns are quarantined
    and the number of repeated valid rows is recorded beside the table."""
    out = out or output_path(spark, "tweets")
    raw = load_table(spark, data_dir, "tweets")
    clean, rejected = clean_posts(raw)
    write_table(rejected, f"{out}/quarantine")
    repeats = raw.where(valid_rows(raw)).agg(
        (F.count(F.lit(1)) - F.count_distinct("tweet_id")).alias("repeated_rows"))
    write_table(repeats, f"{out}/repeats")
    return write_table(clean, f"{out}/table")


def tweet_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and share of posts per language value (exact text)."""
    p = posts(spark, data_dir, "language")
    total = p.agg(F.count(F.lit(1))).scalar()
    return (p.groupBy("language").agg(F.count(F.lit(1)).alias("posts"))
            .withColumn("share", F.col("posts") / total))


def tweet_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts and distinct authors per region value."""
    return posts(spark, data_dir, "region", "external_author_id").groupBy("region").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("external_author_id").alias("authors"))


def tweet_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per calendar month of publication, ranked busiest first."""
    p = posts(spark, data_dir, "publish_time", "year", "month").where(F.col("publish_time").isNotNull())
    per = p.groupBy("year", "month").agg(F.count(F.lit(1)).alias("posts"))
    return competition_rank(per, "posts").select("year", "month", "posts", "rank")


def tweet_duplicate_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated records in the raw shards: repeated ids, ids in several
    shards and exact repeats of whole rows."""
    raw = load_table(spark, data_dir, "tweets")
    per_id = raw.groupBy("tweet_id").agg(F.count(F.lit(1)).alias("_n"),
                                         F.count_distinct("source_file").alias("_files"))
    base = per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_ids"),
                      F.count_if(F.col("_files") > 1).alias("cross_shard_ids"))
    whole = raw.distinct().agg(F.count(F.lit(1))).scalar()
    return base.select(
        "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
        F.try_divide(F.col("rows") - F.col("distinct_ids"), F.col("rows")).alias("duplicate_share"),
        "cross_shard_ids", (F.col("rows") - whole).alias("exact_repeats"))


def category_key_terms(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """The words that most set the posts of each account category apart from all
    other posts, by log odds ratio over its standard error.

    A post counts once per word; links and account names are no words. Every
    post also counts for the empty word, which so gives the number of posts in
    one pass. The counts are written, as totals and words are both read from
    them; the rank keeps only the best words of each task before it shuffles.
    """
    p = posts(spark, data_dir, "content", "account_category").where(F.col("account_category").isNotNull())
    plain = F.regexp_replace(F.regexp_replace("content", r"(?i)https?://\S*", " "), r"@[\p{L}\p{Nd}_]*", " ")
    words = F.array_distinct(F.transform(F.regexp_extract_all(plain, F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0)), F.lower))
    words = F.array_append(F.coalesce(words, F.array().cast("array<string>")), F.lit(""))
    counts = write_table(p.select("account_category", F.explode(words).alias("word")).groupBy(
        "word", "account_category").agg(F.count(F.lit(1)).alias("posts")), output_path(spark, "category-words"))
    totals = counts.where(F.col("word") == "").select("account_category", F.col("posts").alias("size"))
    everything = totals.agg(F.sum("size")).scalar()
    anywhere = F.sum("posts").over(Window.partitionBy("word"))
    rows = counts.where(F.col("word") != "").withColumn("anywhere", anywhere).join(totals, "account_category")
    within, without = F.col("posts") + 0.5, F.col("size") - F.col("posts") + 0.5
    elsewhere = F.col("anywhere") - F.col("posts") + 0.5
    neither = everything - F.col("size") - F.col("anywhere") + F.col("posts") + 0.5
    error = F.sqrt(1 / within + 1 / without + 1 / elsewhere + 1 / neither)
    scored = rows.withColumn("score", F.ln(within * neither / (without * elsewhere)) / error)
    best = Window.partitionBy("account_category").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "account_category", "rank", "word", "posts", "score")


def tweet_author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, active days, follower counts at the first and last
    post, and share of all posts. An author with a large share of the posts
    is reduced by the partial aggregation like any other."""
    p = posts(spark, data_dir, "external_author_id", "author", "tweet_id", "publish_time", "followers")
    total = p.agg(F.count(F.lit(1))).scalar()
    timed = F.col("publish_time").isNotNull()
    per = p.groupBy("external_author_id").agg(
        F.min("author").alias("author"), F.count(F.lit(1)).alias("posts"),
        F.count_distinct(F.to_date("publish_time")).alias("active_days"),
        F.min_by("followers", F.when(timed, F.struct("publish_time", "tweet_id"))).alias("first_followers"),
        F.max_by("followers", F.when(timed, F.struct("publish_time", "tweet_id"))).alias("last_followers"))
    return per.withColumn("share", F.col("posts") / total)


def encoded_features(p: DataFrame) -> DataFrame:
    """The eight account features as doubles."""
    return p.select(
        "tweet_id",
        indicator(F.col("region"), "Unknown").alias("region"),
        indicator(F.col("language"), "Russian").alias("language"),
        indicator(F.col("account_type"), "Right").alias("account_type"),
        F.col("following").cast("double").alias("following"),
        F.col("followers").cast("double").alias("followers"),
        F.col("updates").cast("double").alias("updates"),
        F.col("retweet").cast("double").alias("retweet"),
        category_score(F.col("account_category"), CATEGORY_SCORES).alias("account_category"))


def correlation_matrix(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    """Full Pearson matrix in long form (feature_a, feature_b, correlation).

    Each unordered pair is computed once over its complete rows and mirrored,
    so the matrix is exactly symmetric; the diagonal is 1 unless the column
    is constant (then NULL, like every correlation with it).
    """
    from tessera.operators.core import pairwise_correlations
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    half = pairwise_correlations(df, pairs, "feature_a", "feature_b")
    diag = F.col("feature_a") == F.col("feature_b")
    half = half.select("feature_a", "feature_b", F.when(diag, F.when(F.col("correlation").isNotNull(), F.lit(1.0)))
                       .otherwise(F.col("correlation")).alias("correlation"))
    mirror = half.where(~diag).select(F.col("feature_b").alias("feature_a"),
                                      F.col("feature_a").alias("feature_b"), "correlation")
    return half.unionByName(mirror)


def tweet_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation matrix of eight encoded account features."""
    return correlation_matrix(encoded_features(posts(spark, data_dir, "tweet_id", *FEATURES)), FEATURES)


def category_regression(p: DataFrame) -> DataFrame:
    """Least squares of the category score on the unknown-region and
    right-account indicators, with a summary of in-sample predictions."""
    spark = p.sparkSession
    enc = encoded_features(p)
    fit = fit_ols(enc, ["region", "account_type"], "account_category")
    pred = fit["model"].transform(fit["data"]).agg(
        F.avg("prediction"), F.stddev_samp("prediction"), F.min("prediction"), F.max("prediction")).collect()[0]
    rows = [("intercept", fit["intercept"]), ("region", fit["coefficients"]["region"]),
            ("account_type", fit["coefficients"]["account_type"]), ("pred_mean", pred[0]),
            ("pred_sd", pred[1]), ("pred_min", pred[2]), ("pred_max", pred[3]), ("n", float(fit["n"]))]
    return spark.createDataFrame(rows, "term string, estimate double")


def tweet_category_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of the category score on two account indicators."""
    return category_regression(posts(spark, data_dir, "tweet_id", *FEATURES))


def category_forest(p: DataFrame, seed: int = 7) -> DataFrame:
    """Random forest (20 trees, depth 5) predicting the account category from
    the region, language and account-type indicators; posts whose id is a
    multiple of 5 are held out. Reports weighted F1, accuracy, the accuracy
    of always predicting the most frequent training class, and test rows."""
    spark = p.sparkSession
    classes = F.create_map(*[x for i, c in enumerate(CATEGORY_CLASSES, start=1)
                             for x in (F.lit(c), F.lit(float(i)))])
    other = float(len(CATEGORY_CLASSES) + 1)
    enc = p.select(
        "tweet_id", indicator(F.col("region"), "Unknown").alias("region"),
        indicator(F.col("language"), "Russian").alias("language"),
        indicator(F.col("account_type"), "Right").alias("account_type"),
        F.coalesce(F.try_element_at(classes, F.col("account_category")), F.lit(other)).alias("label"))
    data = assemble(enc, ["region", "language", "account_type"]).select("tweet_id", "features", "label")
    data = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = data.where(F.col("tweet_id") % 5 != 0)
        test = data.where(F.col("tweet_id") % 5 == 0)
        model = RandomForestClassifier(numTrees=20, maxDepth=5, seed=seed).fit(train)
        pred = model.transform(test).select(F.col("label").cast("int").alias("label"),
                                            F.col("prediction").cast("int").alias("prediction"))
        majority = (train.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
                    .orderBy(F.col("n").desc(), F.col("label").asc()).limit(1).collect())
        major = int(majority[0]["label"]) if majority else -1
        stats = pred.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col("label") == F.col("prediction")).alias("hit"),
                         F.count_if(F.col("label") == major).alias("base")).collect()[0]
        report = class_report(pred, "label", "prediction", list(range(1, len(CATEGORY_CLASSES) + 2)))
        f1 = report.where(F.col("class") == 0).collect()[0]["f1"]
    finally:
        data.unpersist()
    n = stats["n"]
    rows = [("weighted_f1", float(f1)), ("accuracy", stats["hit"] / n if n else None),
            ("baseline_accuracy", stats["base"] / n if n else None), ("test_rows", float(n))]
    return spark.createDataFrame(rows, "metric string, value double")


def tweet_category_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the account category with a random forest on a held-out fifth."""
    return category_forest(posts(spark, data_dir, "tweet_id", *FEATURES))


def tweet_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category's posts by hour of day; empty hours kept."""
    p = posts(spark, data_dir, "account_category", "publish_time").where(F.col("publish_time").isNotNull())
    counts = p.groupBy("account_category", F.hour("publish_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("posts"))
    totals = counts.groupBy("account_category").agg(F.sum("posts").alias("_total"))
    grid = totals.select("account_category", "_total", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    found = counts.select(F.col("account_category").alias("_cat"), F.col("hour").alias("_hour"),
                          F.col("posts").alias("_posts"))
    joined = grid.join(found, F.col("account_category").eqNullSafe(F.col("_cat"))
                       & (F.col("hour") == F.col("_hour")), "left")
    n = F.coalesce(F.col("_posts"), F.lit(0)).cast("long")
    return joined.select("account_category", F.col("hour").cast("int").alias("hour"),
                         n.alias("posts"), (n / F.col("_total")).alias("share"))


def approx_content_terms(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The most frequent hashtags (lower case) over all posts.

    Hashtags are counted exactly with a partial aggregation per task, which
    meets any error bound; only the top ``k`` distinct tags are returned.
    """
    p = posts(spark, data_dir, "content")
    tags = p.select(F.explode(F.regexp_extract_all("content", F.lit(HASHTAG), 0)).alias("_t"))
    counts = tags.groupBy(F.lower("_t").alias("hashtag")).agg(F.count(F.lit(1)).alias("estimated_count"))
    return counts.orderBy(F.col("estimated_count").desc(), F.col("hashtag").asc()).limit(k)


def approx_monthly_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Distinct authors per month of publication, estimated with HyperLogLog++
    (relative standard deviation ``rsd``)."""
    p = posts(spark, data_dir, "external_author_id", "publish_time", "year", "month").where(F.col("publish_time").isNotNull())
    return p.groupBy("year", "month").agg(
        F.approx_count_distinct("external_author_id", rsd).alias("authors"))


def author_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts whose attributes are not constant over their posts.

    Region, language, account type and category should not change for an
    account; per account this counts the distinct values of each (NULL counts
    as a value) over its clean posts, and marks the account consistent when
    every count is one.
    """
    attrs = ("account_category", "region", "language", "account_type")
    p = posts(spark, data_dir, "external_author_id", *attrs)
    per = p.groupBy("external_author_id").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count_distinct(F.struct(F.col(a))).alias(f"{a}_values") for a in attrs])
    consistent = F.lit(True)
    for a in attrs:
        consistent = consistent & (F.col(f"{a}_values") == 1)
    return per.withColumn("consistent", consistent)


def copied_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that at least two accounts posted, to expose accounts that act
    together. Case, links and spacing of a text do not matter."""
    p = posts(spark, data_dir, "tweet_id", "content", "external_author_id", "publish_time")
    plain = F.regexp_replace(F.lower("content"), r"https?://\S*", "")
    text = F.regexp_replace(F.regexp_replace(plain, r"\s+", " "), "^ | $", "")
    order = F.struct(F.isnull("publish_time"), "publish_time", "external_author_id")
    return p.withColumn("text", text).where("text <> ''").groupBy("text").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("external_author_id").alias("accounts"),
        F.min("publish_time").alias("first_time"), F.max("publish_time").alias("last_time"),
        F.min_by("external_author_id", order).alias("first_account")).where("accounts >= 2")


def tweet_corpus_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The corpus questions in one (section, item, value) table.

    The shards are read as one table, slid rows quarantined and the clean
    posts written once; languages, regions, months, duplicates,
    correlations, the category regression and the forest are computed from
    that table.
    """
    out = out or output_path(spark, "tweet_corpus_report")
    p = ingest_tweets(spark, data_dir, f"{out}/posts")
    language = p.groupBy("language").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("language").alias("section"), F.col("language").alias("item"), "value")
    region = p.groupBy("region").agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("region").alias("section"), F.col("region").alias("item"), "value")
    month = (p.where(F.col("publish_time").isNotNull())
             .groupBy(F.date_format("publish_time", "yyyy-MM").alias("item"))
             .agg(F.count(F.lit(1)).alias("value")).select(F.lit("month").alias("section"), "item", "value"))
    raw = load_table(spark, data_dir, "tweets")
    dup = raw.agg(((F.count(F.lit(1)) - F.count_distinct("tweet_id")) / F.count(F.lit(1))).alias("value")).select(
        F.lit("duplicates").alias("section"), F.lit("duplicate_share").alias("item"), "value")
    corr = (correlation_matrix(encoded_features(p), FEATURES).where(F.col("feature_a") == "account_category")
            .select(F.lit("correlation").alias("section"),
                    F.concat(F.lit("account_category~"), F.col("feature_b")).alias("item"),
                    F.col("correlation").alias("value")))
    reg = category_regression(p).select(F.lit("regression").alias("section"), F.col("term").alias("item"),
                                         F.col("estimate").alias("value"))
    forest = category_forest(p).select(F.lit("forest").alias("section"), F.col("metric").alias("item"), "value")
    return write_table(section_rows([language, region, month, dup, corr, reg, forest]), f"{out}/report")


# ---------------------------------------------------------------- DuckDB statements
# DuckDB statements over the raw shards that state what some jobs return.

POSTS_CTE = """
WITH posts AS (
    SELECT DISTINCT ON (tweet_id) *, try_strptime(publish_date, '%-m/%-d/%Y %-H:%M') AS publish_time
    FROM tweets
    WHERE regexp_full_match(following, '[0-9]+') AND regexp_full_match(followers, '[0-9]+')
      AND regexp_full_match(updates, '[0-9]+')
    ORDER BY tweet_id, source_file
)
"""

TWEET_LANGUAGE_SHARE_SQL = POSTS_CTE + """
SELECT language, count(*) AS posts, count(*) / (SELECT count(*) FROM posts) AS share FROM posts GROUP BY 1
"""

TWEET_REGION_COUNTS_SQL = POSTS_CTE + """
SELECT region, count(*) AS posts, count(DISTINCT external_author_id) AS authors FROM posts GROUP BY 1
"""

TWEET_MONTHLY_ACTIVITY_SQL = POSTS_CTE + """
SELECT year(publish_time) AS year, month(publish_time) AS month, count(*) AS posts,
       CAST(rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS rank
FROM posts WHERE publish_time IS NOT NULL GROUP BY 1, 2
"""

TWEET_DUPLICATE_SHARE_SQL = """
SELECT count(*) AS rows, count(DISTINCT tweet_id) AS distinct_ids,
       count(*) - count(DISTINCT tweet_id) AS repeated_rows,
       (count(*) - count(DISTINCT tweet_id)) / count(*) AS duplicate_share,
       (SELECT count(*) FROM (SELECT tweet_id FROM tweets GROUP BY 1 HAVING count(DISTINCT source_file) > 1))
           AS cross_shard_ids,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tweets)) AS exact_repeats
FROM tweets
"""

TWEET_AUTHOR_ACTIVITY_SQL = POSTS_CTE + """
SELECT external_author_id, min(author) AS author, count(*) AS posts,
       count(DISTINCT CAST(publish_time AS DATE)) AS active_days,
       CAST(arg_min(followers, (publish_time, tweet_id)) FILTER (WHERE publish_time IS NOT NULL) AS BIGINT)
           AS first_followers,
       CAST(arg_max(followers, (publish_time, tweet_id)) FILTER (WHERE publish_time IS NOT NULL) AS BIGINT)
           AS last_followers,
       count(*) / (SELECT count(*) FROM posts) AS share
FROM posts GROUP BY 1
"""

TWEET_HOURLY_PROFILE_SQL = POSTS_CTE + """
, c AS (SELECT account_category, hour(publish_time) AS hour, count(*) AS posts
        FROM posts WHERE publish_time IS NOT NULL GROUP BY 1, 2),
t AS (SELECT account_category, sum(posts) AS total FROM c GROUP BY 1)
SELECT t.account_category, CAST(h.i AS INTEGER) AS hour, coalesce(c.posts, 0) AS posts,
       coalesce(c.posts, 0) / t.total AS share
FROM t, range(24) h(i)
LEFT JOIN c ON c.account_category IS NOT DISTINCT FROM t.account_category AND c.hour = h.i
"""

INGEST_TWEETS_SQL = POSTS_CTE + """
SELECT tweet_id, source_file, author, external_author_id, content, region, language, publish_time,
       year(publish_time) AS year, month(publish_time) AS month, CAST(following AS BIGINT) AS following,
       CAST(followers AS BIGINT) AS followers, CAST(updates AS BIGINT) AS updates, post_type, account_type,
       TRY_CAST(retweet AS INTEGER) AS retweet, account_category
FROM posts
"""

AUTHOR_ATTRIBUTE_DRIFT_SQL = POSTS_CTE + """
SELECT external_author_id, count(*) AS posts,
       count(DISTINCT {'v': account_category}) AS account_category_values,
       count(DISTINCT {'v': region}) AS region_values,
       count(DISTINCT {'v': language}) AS language_values,
       count(DISTINCT {'v': account_type}) AS account_type_values,
       count(DISTINCT {'v': account_category}) = 1 AND count(DISTINCT {'v': region}) = 1
           AND count(DISTINCT {'v': language}) = 1 AND count(DISTINCT {'v': account_type}) = 1 AS consistent
FROM posts GROUP BY 1
"""

CATEGORY_KEY_TERMS_SQL = POSTS_CTE + r"""
, post AS (
  SELECT account_category AS category, list_distinct(list_transform(regexp_extract_all(regexp_replace(regexp_replace(
    content, 'https?://\S*', ' ', 'gi'), '@[\p{L}\p{Nd}_]*', ' ', 'g'), '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words
  FROM posts WHERE account_category IS NOT NULL),
size AS (SELECT category, count(*) AS size FROM post GROUP BY 1),
own AS (SELECT category, word, count(*) AS posts FROM (SELECT category, unnest(words) AS word FROM post) GROUP BY 1, 2),
cell AS (
  SELECT category, word, posts, posts + 0.5::DOUBLE AS a, size - posts + 0.5::DOUBLE AS b,
    sum(posts) OVER (PARTITION BY word) - posts + 0.5::DOUBLE AS c,
    (SELECT count(*) FROM post) - size - (sum(posts) OVER (PARTITION BY word) - posts) + 0.5::DOUBLE AS d
  FROM own JOIN size USING (category)),
scored AS (SELECT *, ln(a * d / (b * c)) / sqrt(1 / a + 1 / b + 1 / c + 1 / d) AS score FROM cell)
SELECT category AS account_category, CAST(row_number() OVER (PARTITION BY category ORDER BY round(score, 9) DESC, word) AS INT) AS rank,
       word, posts, score
FROM scored QUALIFY rank <= 20
"""

ORACLE_SQL = {
    "category_key_terms": CATEGORY_KEY_TERMS_SQL,
    "author_attribute_drift": AUTHOR_ATTRIBUTE_DRIFT_SQL,
    "ingest_tweets": INGEST_TWEETS_SQL,
    "tweet_language_share": TWEET_LANGUAGE_SHARE_SQL,
    "tweet_region_counts": TWEET_REGION_COUNTS_SQL,
    "tweet_monthly_activity": TWEET_MONTHLY_ACTIVITY_SQL,
    "tweet_duplicate_share": TWEET_DUPLICATE_SHARE_SQL,
    "tweet_author_activity": TWEET_AUTHOR_ACTIVITY_SQL,
    "tweet_hourly_profile": TWEET_HOURLY_PROFILE_SQL,
}
