"""Feed selection: followed accounts, tracked terms and languages.

The follow list and the term list are small dimension tables, but their size
is not bounded by the data, so joins use a broadcast only after a row-count
check (``broadcast_if_small``); above the limit Spark's shuffle join runs.

A post is *followed* when its author, the author it replies to or the author
it reposts is followed.  A term matches when every word of the term is among
the post's words; words split on anything but letters, digits and '_',
case ignored.

Terms are matched in the post's own row when their lists are few enough to
travel to every task: one broadcast row holds the lists by the hash of their
first word, so a post looks up only its own words and nothing shuffles.
A larger term table is matched by an equi-join on words instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from iocpulse.functions.indicators import is_mention, lowered_tokens
from iocpulse.functions.words import words

# Post fields that the selection reads.
FEED_FIELDS = ("text", "user_id", "reply_to_user_id", "reposted_user_id", "lang")

# Largest dimension table (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Marks `df` for broadcast when it has at most `limit` rows; otherwise leaves the join to a shuffle."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def follow_ids(follows: DataFrame) -> DataFrame:
    """Distinct followed account ids: user_id, listed (rows), first_followed."""
    return follows.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("listed"), F.min("followed_at").alias("first_followed")
    )


def term_list(terms: DataFrame) -> DataFrame:
    """Distinct non-empty word lists of the tracked terms, with the term ids giving each."""
    w = terms.select("term_id", words(F.col("term")).alias("words")).where(F.size("words") > 0)
    return w.groupBy("words").agg(F.array_sort(F.collect_set("term_id")).alias("term_ids"))


def _followed_ids(posts: DataFrame, follows: DataFrame | None, ids: list[int] | None) -> DataFrame:
    """The followed ids: an explicit list when given, else the distinct ids of the follow table."""
    if ids is not None:
        return posts.sparkSession.createDataFrame([(int(i),) for i in ids], "user_id bigint").distinct()
    return follows.select("user_id").where(F.col("user_id").isNotNull()).distinct()


def followed_flag(posts: DataFrame, followed: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Adds ``followed``: the post's author, reply target or repost author is in `followed`.

    Up to `limit` distinct ids are broadcast and probed by three left joins,
    one per id column, with no shuffle; each keeps every post exactly once
    because the ids are distinct.  Beyond the limit a batch of posts is
    matched through narrow (line_id, account) rows, and posts are flagged by
    one join on line_id, so the wide post rows shuffle once; a stream, which
    cannot aggregate here, keeps the three joins.
    """
    ids = followed.select(F.col("user_id").alias("_fid")).distinct()
    small = ids.limit(limit + 1).count() <= limit
    cols = ("user_id", "reply_to_user_id", "reposted_user_id")
    if not small and not posts.isStreaming:
        accounts = F.filter(F.array_distinct(F.array(*cols)), lambda x: x.isNotNull())
        pairs = posts.select("line_id", F.explode(accounts).alias("_fid"))
        hit = pairs.join(ids, "_fid", "left_semi").select("line_id").distinct().withColumn("_hit", F.lit(True))
        out = posts.join(hit, "line_id", "left")
        return out.withColumn("followed", F.coalesce("_hit", F.lit(False))).drop("_hit")
    if small:
        ids = F.broadcast(ids)
    out = posts
    for i, c in enumerate(cols):
        flag = f"_f{i}"
        out = out.join(ids.withColumnRenamed("_fid", flag), F.col(c) == F.col(flag), "left")
    hit = F.col("_f0").isNotNull() | F.col("_f1").isNotNull() | F.col("_f2").isNotNull()
    return out.withColumn("followed", hit).drop("_f0", "_f1", "_f2")


# Largest number of distinct term word lists matched in-row from one broadcast lookup row.
TERM_LOOKUP_LIMIT = 100_000


def _slot(word: Column, slots: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(slots)).cast("int")


def term_lookup(term_words: DataFrame, slots: int) -> DataFrame:
    """One row ``_terms``: an array of `slots` entries, each with the word lists whose first word hashes there."""
    keyed = term_words.select(F.array_distinct("words").alias("words")).select(
        _slot(F.col("words")[0], slots).alias("_slot"), "words")
    filled = keyed.groupBy("_slot").agg(F.collect_list("words").alias("_lists"))
    every = term_words.sparkSession.range(slots).select(F.col("id").cast("int").alias("_slot")).join(filled, "_slot", "left")
    none = F.array().cast("array<array<string>>")
    ordered = F.array_sort(F.collect_list(F.struct("_slot", F.coalesce("_lists", none).alias("_lists"))))
    return every.agg(ordered.alias("_all")).select(F.col("_all._lists").alias("_terms"))


def has_term(post_words: Column, lookup: Column, slots: int) -> Column:
    """True when every word of some list in `lookup` (see ``term_lookup``) is among `post_words`.

    A word meets only the lists in its own slot, so the cost of a post does not grow with the number of lists.
    """
    return F.exists(post_words, lambda w: F.exists(
        F.get(lookup, _slot(w, slots)),
        lambda t: F.forall(t, lambda x: F.array_contains(post_words, x))))


def lookup_term_flag(posts: DataFrame, term_words: DataFrame, slots: int) -> DataFrame:
    """Adds ``term_match`` row by row from one broadcast lookup row; no aggregation of posts.

    The lookup row is attached by an equi-join on a constant key, so this
    works on a stream as well.  Catalyst folds the key and plans a broadcast
    nested-loop join whose build side is exactly one row (a global
    aggregate), so each post meets one row.  The caller bounds the number of
    term lists that row holds.
    """
    lookup = term_lookup(term_words, slots).withColumn("_k", F.lit(1))
    p = posts.withColumn("_k", F.lit(1)).join(F.broadcast(lookup), "_k", "left").drop("_k")
    # The words leave through a one-row generator: a later filter on the match cannot be pushed below it,
    # which would split the text again for every word that it looks up.
    p = p.select("*", F.explode(F.array(F.array_distinct(words(F.col("text"))))).alias("_pw"))
    match = F.coalesce(has_term(F.col("_pw"), F.col("_terms"), slots), F.lit(False))
    return p.withColumn("term_match", match).drop("_pw", "_terms")


def term_flag(posts: DataFrame, term_words: DataFrame, limit: int = TERM_LOOKUP_LIMIT) -> DataFrame:
    """Adds ``term_match``: every word of some tracked term is among the post's words.

    Up to `limit` distinct term lists are matched in-row (``lookup_term_flag``).
    Beyond it each post's distinct words are exploded and joined to the term
    words (an equi-join on the word); a term matches a post when all its
    words are found, and posts are flagged with a left join on line_id, so a
    post matching many terms still appears once.
    """
    n = term_words.limit(limit + 1).count()
    if n <= limit:
        return lookup_term_flag(posts, term_words, max(n, 1))
    terms = term_words.select(F.to_json("words").alias("_tid"), "words")
    term_sizes = terms.select("_tid", F.size("words").alias("_n"))
    term_word = terms.select("_tid", F.explode(F.array_distinct("words")).alias("_w"))
    tw = broadcast_if_small(term_word)
    post_words = posts.select("line_id", F.explode(F.array_distinct(words(F.col("text")))).alias("_w"))
    hits = post_words.join(tw, "_w").groupBy("line_id", "_tid").agg(F.count(F.lit(1)).alias("_k"))
    sizes = broadcast_if_small(term_sizes)
    matched = (
        hits.join(sizes, "_tid").where(F.col("_k") == F.col("_n"))
        .select("line_id").distinct().withColumn("term_match", F.lit(True))
    )
    return posts.join(matched, "line_id", "left").withColumn("term_match", F.coalesce("term_match", F.lit(False)))


def filter_language(posts: DataFrame, langs=("en",)) -> DataFrame:
    return posts.where(F.col("lang").isin(list(langs)))


def filter_followed(posts: DataFrame, follows: DataFrame | None = None, ids: list[int] | None = None) -> DataFrame:
    """Posts written by, replying to or reposting a followed account.

    An explicit `ids` list, when given, replaces the follow table.
    """
    return followed_flag(posts, _followed_ids(posts, follows, ids)).where(F.col("followed")).drop("followed")


def filter_terms(posts: DataFrame, terms: DataFrame) -> DataFrame:
    return term_flag(posts, term_list(terms)).where(F.col("term_match")).drop("term_match")


def select_feed(posts: DataFrame, follows: DataFrame, terms: DataFrame, langs=("en",), ids: list[int] | None = None) -> DataFrame:
    """The whole subscription: (followed OR term match) AND language.

    Adds the ``followed`` and ``term_match`` flags.  The language test runs
    first, so later joins see only posts in the selected languages.
    """
    p = filter_language(posts, langs)
    p = followed_flag(p, _followed_ids(p, follows, ids))
    p = term_flag(p, term_list(terms))
    return p.where(F.col("followed") | F.col("term_match"))


def stream_term_flag(posts: DataFrame, terms: DataFrame, limit: int = TERM_LOOKUP_LIMIT) -> DataFrame:
    """Adds ``term_match`` without aggregating the posts, so it works on a stream.

    The distinct term word lists travel to every task as broadcast lookup
    rows of about `limit` lists each; see ``lookup_term_flag``.
    """
    lists = term_list(terms).select("words")
    n = lists.count()
    blocks = n // limit + 1
    out = posts.withColumn("_matched", F.lit(False))
    for block in range(blocks):
        part = lists.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
        out = lookup_term_flag(out, part, n // blocks + 1)
        out = out.withColumn("_matched", F.col("_matched") | F.col("term_match")).drop("term_match")
    return out.withColumnRenamed("_matched", "term_match")


def stream_feed_flag(posts: DataFrame, follows: DataFrame, terms: DataFrame, langs=("en",),
                     ids: list[int] | None = None) -> DataFrame:
    """Adds ``followed``, ``term_match`` and ``selected`` to a stream of posts, without an aggregation."""
    p = stream_term_flag(followed_flag(posts, _followed_ids(posts, follows, ids)), terms)
    chosen = F.col("lang").isin(list(langs)) & (F.col("followed") | F.col("term_match"))
    return p.withColumn("selected", F.coalesce(chosen, F.lit(False)))


def select_stream_feed(posts: DataFrame, follows: DataFrame, terms: DataFrame, langs=("en",),
                       ids: list[int] | None = None) -> DataFrame:
    """select_feed for a streaming DataFrame of posts (no aggregation on the stream)."""
    return stream_feed_flag(posts, follows, terms, langs, ids).where("selected").drop("selected")


def matching_terms(posts: DataFrame, term_words: DataFrame, limit: int = TERM_LOOKUP_LIMIT) -> DataFrame:
    """Adds ``terms``: every word list of `term_words` whose words are all among the post's.

    The lists travel to every task as broadcast rows of about `limit` lists
    each, filed by the hash of their first word.  A post looks up each of its
    distinct words, so it finds a list once and meets few others.
    """
    n = term_words.count()
    blocks, slots = n // limit + 1, n // (n // limit + 1) + 1
    first = F.col("words")[0]
    out = posts.select("*", F.explode(F.array(F.array_distinct(words(F.col("text"))))).alias("_pw")).withColumn("terms", F.array().cast("array<array<string>>"))
    for block in range(blocks):
        filed = (term_words.where(F.pmod(F.xxhash64("words"), F.lit(blocks)) == block)
                 .groupBy(_slot(first, slots).alias("_slot")).agg(F.collect_list("words").alias("_lists")))
        lookup = filed.agg(F.map_from_entries(F.collect_list(F.struct("_slot", "_lists"))).alias("_filed")).withColumn("_k", F.lit(1))
        out = out.withColumn("_k", F.lit(1)).join(F.broadcast(lookup), "_k", "left").drop("_k")
        found = F.transform("_pw", lambda w: F.filter(
            F.coalesce(F.try_element_at("_filed", _slot(w, slots)), F.array().cast("array<array<string>>")),
            lambda t: (t[0] == w) & F.forall(t, lambda x: F.array_contains("_pw", x))))
        out = out.withColumn("terms", F.concat("terms", F.flatten(found))).drop("_filed")
    return out.drop("_pw")


def term_yield(posts: DataFrame, follows: DataFrame, terms: DataFrame, langs=("en",)) -> DataFrame:
    """Per distinct term: posts that match it, those with an indicator, and those the feed has only through it.

    A sole post is not followed and matches no other term.  Terms that match
    nothing are listed with zeros.
    """
    lists = term_list(terms).select("words")
    p = followed_flag(filter_language(posts, langs), _followed_ids(posts, follows, None))
    matched = matching_terms(p, lists).where(F.size("terms") > 0).select(
        F.exists(lowered_tokens(F.col("text")), is_mention).alias("indicator"),
        (~F.col("followed") & (F.size("terms") == 1)).alias("sole"), F.explode("terms").alias("words"))
    found = matched.groupBy("words").agg(
        F.count("*").alias("posts"), F.count(F.when(F.col("indicator"), 1)).alias("indicator_posts"),
        F.count(F.when(F.col("sole"), 1)).alias("sole_posts"))
    return lists.join(found, "words", "left").fillna(0, ["posts", "indicator_posts", "sole_posts"])


# Reference SQL (DuckDB) for follow_ids over followed_accounts.
FOLLOW_IDS_SQL = """
SELECT user_id, count(*) AS listed, min(followed_at) AS first_followed
FROM followed_accounts
WHERE user_id IS NOT NULL
GROUP BY user_id
"""

# Reference SQL (DuckDB) for term_list over tracked_terms.
TERM_LIST_SQL = """
WITH w AS (
  SELECT term_id,
         list_transform(list_filter(regexp_split_to_array(term, '[^\\p{L}\\p{Nd}_]+'), lambda x: x <> ''),
                        lambda x: lower(x)) AS words
  FROM tracked_terms WHERE term IS NOT NULL
)
SELECT words, list_sort(list(term_id)) AS term_ids
FROM w WHERE len(words) > 0
GROUP BY words
"""
