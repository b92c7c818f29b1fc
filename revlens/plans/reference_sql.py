"""Reference SQL for the exact queries, written for DuckDB.

Each constant states, in plain SQL over the tables ``review_prepared``,
``review_raw`` and ``review_lines`` (registered as views), what the query
of the same name returns. The test suite runs both and compares them. The
SQL is written for clarity, not speed: it is a specification, and it uses
the simple quadratic self-join for user pairs that the Spark plan avoids.
"""

# Helpfulness ratio of a row: 0 when either vote count is 0 or NULL.
_RATIO = (
    "CASE WHEN helpful_num IS NULL OR helpful_den IS NULL OR helpful_num = 0 OR helpful_den = 0 "
    "THEN 0.0 ELSE helpful_num::DOUBLE / helpful_den END"
)

# Order-independent mean, as the Spark side computes it.
_MEAN = "CAST(SUM(CAST({x} AS DECIMAL(38,18))) AS DOUBLE) / COUNT({x})"

# Text cleaning: ASCII punctuation, lower case, short runs, spaces, edges.
_CLEAN = (
    "regexp_replace(regexp_replace(regexp_replace(lower(translate({t}, "
    "'!\"#$%&''()*+,-./:;<=>?@[\\]^_`{{|}}~', '')), "
    "'([\\p{{L}}\\p{{N}}]{{4,}})|[\\p{{L}}\\p{{N}}]{{1,3}}', '\\1', 'g'), ' +', ' ', 'g'), "
    "'^[\\x09-\\x0d\\x1c-\\x1f\\x85\\p{{Z}}]+|[\\x09-\\x0d\\x1c-\\x1f\\x85\\p{{Z}}]+$', '', 'g')"
)

_YEAR = "year(make_timestamp({t} * 1000000))::INTEGER"

REVIEW_COUNTS_PER_YEAR_PRODUCT = """
SELECT review_year, product_id, n_reviews,
       row_number() OVER (PARTITION BY review_year ORDER BY n_reviews DESC, product_id DESC)::INTEGER
         AS year_rank
FROM (SELECT review_year, product_id, count(*)::BIGINT AS n_reviews
      FROM review_prepared
      WHERE review_year IS NOT NULL AND product_id IS NOT NULL
      GROUP BY ALL)
"""

_WORDS = """
SELECT review_year, product_id, w AS word
FROM (SELECT review_year, product_id, unnest(string_split(review_text, ' ')) AS w
      FROM {src}
      WHERE review_year IS NOT NULL AND product_id IS NOT NULL AND review_text IS NOT NULL)
{where_word}
"""

WORD_COUNTS_PER_YEAR_PRODUCT = (
    "SELECT review_year, product_id, word, count(*)::BIGINT AS word_count FROM ("
    + _WORDS.format(src="review_prepared", where_word="WHERE w <> ''")
    + ") GROUP BY ALL"
)

WORD_COUNT_MAPS = (
    "WITH keys AS (SELECT DISTINCT review_year, product_id FROM review_prepared "
    "WHERE review_year IS NOT NULL AND product_id IS NOT NULL), "
    "wc AS (" + WORD_COUNTS_PER_YEAR_PRODUCT + ") "
    "SELECT k.review_year, k.product_id, "
    "coalesce(map_from_entries(list(struct_pack(k := wc.word, v := wc.word_count)) "
    "FILTER (WHERE wc.word IS NOT NULL)), MAP {}) AS word_counts "
    "FROM keys k LEFT JOIN wc USING (review_year, product_id) GROUP BY ALL"
)

CONCAT_REVIEW_TEXTS = """
SELECT review_year, product_id,
       coalesce(string_agg(review_text, ' ' ORDER BY review_id), '') AS all_text
FROM review_prepared
WHERE review_year IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
"""

TOP_WORDS_ALL_PRODUCTS = (
    "SELECT * FROM (SELECT review_year, product_id, word, word_count, "
    "row_number() OVER (PARTITION BY review_year, product_id "
    "ORDER BY word_count DESC, word DESC)::INTEGER AS word_rank FROM ("
    + WORD_COUNTS_PER_YEAR_PRODUCT
    + ")) WHERE word_rank <= 5"
)


def _top_products_top_words(src: str, keep_empty: bool) -> str:
    where_word = "" if keep_empty else "WHERE w <> ''"
    return f"""
WITH counts AS (
  SELECT review_year, product_id, count(*)::BIGINT AS n_reviews
  FROM {src} WHERE review_year IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_year
                 ORDER BY n_reviews DESC, product_id DESC) AS r FROM counts) WHERE r <= 10),
words AS (
  SELECT review_year, product_id, word, count(*)::BIGINT AS word_count FROM (
  {_WORDS.format(src=src, where_word=where_word)}) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY review_year, product_id
            ORDER BY word_count DESC, word DESC)::INTEGER AS word_rank FROM words)
SELECT t.review_year, t.product_id, t.n_reviews, w.word, w.word_count, w.word_rank
FROM top t LEFT JOIN (SELECT * FROM ranked WHERE word_rank <= 5) w
  USING (review_year, product_id)
"""


TOP_PRODUCTS_TOP_WORDS = _top_products_top_words("review_prepared", False)
TOP_PRODUCTS_TOP_WORDS_WITH_EMPTY = _top_products_top_words("review_prepared", True)

TOP_PRODUCTS_WORD_LISTS = (
    "SELECT review_year, product_id, n_reviews, "
    "coalesce(list(word ORDER BY word_rank) FILTER (WHERE word IS NOT NULL), []::VARCHAR[]) AS words, "
    "coalesce(list(word_count ORDER BY word_rank) FILTER (WHERE word IS NOT NULL), []::BIGINT[]) "
    "AS counts FROM (" + TOP_PRODUCTS_TOP_WORDS + ") GROUP BY ALL"
)

USER_APPRECIATION = f"""
SELECT user_id, {_MEAN.format(x='r')} AS appreciation
FROM (SELECT user_id, {_RATIO} AS r FROM review_prepared WHERE user_id IS NOT NULL)
GROUP BY user_id
ORDER BY appreciation DESC, user_id
"""

USER_APPRECIATION_VALID_VOTES = f"""
SELECT user_id, {_MEAN.format(x='r')} AS appreciation
FROM (SELECT user_id, {_RATIO} AS r FROM review_prepared
      WHERE user_id IS NOT NULL AND helpful_num IS NOT NULL AND helpful_den IS NOT NULL)
GROUP BY user_id
ORDER BY appreciation DESC, user_id
"""

USER_APPRECIATION_IGNORE_MISSING = f"""
SELECT user_id, {_MEAN.format(x='r')} AS appreciation
FROM (SELECT user_id,
             CASE WHEN helpful_num = 0 OR helpful_den = 0 THEN 0.0
                  WHEN helpful_num IS NULL OR helpful_den IS NULL THEN NULL
                  ELSE helpful_num::DOUBLE / helpful_den END AS r
      FROM review_prepared WHERE user_id IS NOT NULL)
GROUP BY user_id
ORDER BY appreciation DESC NULLS LAST, user_id
"""

REVIEW_HELPFULNESS_RATIOS = f"""
SELECT DISTINCT review_id, loaded_at, {_RATIO} AS helpful_ratio FROM review_raw
"""

REVIEW_TOKENS = """
SELECT review_id, pos::INTEGER AS position, word FROM (
  SELECT review_id, unnest(string_split(review_text, ' ')) AS word,
         unnest(range(1, len(string_split(review_text, ' ')) + 1)) AS pos
  FROM (SELECT DISTINCT * FROM review_prepared) WHERE review_text IS NOT NULL)
WHERE word <> ''
"""

_LIKE_ROWS = (
    "SELECT user_id, product_id FROM {src} "
    "WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL"
)

USER_LIKED_PRODUCTS = (
    "SELECT user_id, list_sort(list(DISTINCT product_id)) AS products, "
    "count(DISTINCT product_id)::BIGINT AS n_products, count(*)::BIGINT AS n_liked_rows "
    "FROM (" + _LIKE_ROWS.format(src="review_prepared") + ") GROUP BY user_id"
)

LIKED_THRESHOLD_COUNTS = (
    "SELECT count(*)::BIGINT AS n_users, "
    "count(*) FILTER (WHERE np >= 3)::BIGINT AS kept_by_products, "
    "count(*) FILTER (WHERE np < 3)::BIGINT AS removed_by_products, "
    "count(*) FILTER (WHERE nr >= 3)::BIGINT AS kept_by_rows "
    "FROM (SELECT user_id, count(DISTINCT product_id) AS np, count(*) AS nr FROM ("
    + _LIKE_ROWS.format(src="review_prepared")
    + ") GROUP BY user_id)"
)

PRODUCT_LIKER_COUNTS = (
    "WITH l AS (SELECT DISTINCT * FROM (" + _LIKE_ROWS.format(src="review_prepared") + ")), "
    "u AS (SELECT user_id, count(*) AS n FROM l GROUP BY user_id) "
    "SELECT product_id, count(*)::BIGINT AS n_likers, "
    "(count(*) * (count(*) - 1) // 2)::BIGINT AS n_pairs, "
    "count(*) FILTER (WHERE u.n >= 3)::BIGINT AS n_likers_3 "
    "FROM l JOIN u USING (user_id) GROUP BY product_id"
)


def _pairs(src: str) -> str:
    return (
        "WITH l AS (SELECT DISTINCT * FROM (" + _LIKE_ROWS.format(src=src) + ")) "
        "SELECT a.user_id AS user1, b.user_id AS user2, "
        "list_sort(list(a.product_id)) AS products, count(*)::BIGINT AS n_shared "
        "FROM l a JOIN l b ON a.product_id = b.product_id AND a.user_id < b.user_id "
        "GROUP BY ALL HAVING count(*) >= 3"
    )


def _groups(src: str) -> str:
    return (
        "SELECT list_sort(list(DISTINCT u)) AS users, products FROM ("
        "SELECT products, unnest([user1, user2]) AS u FROM (" + _pairs(src) + ")) "
        "GROUP BY products"
    )


SIMILAR_USER_PAIRS = _pairs("review_prepared")
AFFINITY_GROUPS = _groups("review_prepared")

_CURRENT = """
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
   FROM review_raw) WHERE rn = 1)
"""

CURRENT_REVIEWS = "SELECT * FROM " + _CURRENT


def _prepared_from_raw(src: str) -> str:
    return (
        "(SELECT review_id, product_id, user_id, helpful_num, helpful_den, score, "
        + _YEAR.format(t="time_s")
        + " AS review_year, "
        + _CLEAN.format(t="review_text")
        + " AS review_text FROM "
        + src
        + ")"
    )


PREPARE_REVIEWS = "SELECT * FROM " + _prepared_from_raw("review_raw")

RAW_TOP_PRODUCTS_TOP_WORDS = _top_products_top_words(_prepared_from_raw(_CURRENT), False)

RAW_USER_APPRECIATION = f"""
SELECT user_id, {_MEAN.format(x='r')} AS appreciation
FROM (SELECT user_id, {_RATIO} AS r FROM {_CURRENT} WHERE user_id IS NOT NULL)
GROUP BY user_id
ORDER BY appreciation DESC, user_id
"""

RAW_AFFINITY_GROUPS = _groups(_CURRENT)

EPOCH_TRANSFORM_ROWS = (
    "SELECT " + _YEAR.format(t="time_s") + " AS review_year, product_id, review_text "
    "FROM review_raw WHERE time_s IS NOT NULL"
)

VALIDATE_REVIEW_RAW = """
SELECT DISTINCT review_id, loaded_at,
  CASE WHEN score IS NULL OR score < 1 OR score > 5 THEN 'score'
       WHEN time_s IS NULL THEN 'time'
       WHEN helpful_num IS NULL OR helpful_den IS NULL OR helpful_num < 0 OR helpful_den < 0
         THEN 'votes'
       WHEN review_text IS NULL THEN 'text' END AS problem
FROM review_raw
"""

UPSERT_REVIEWS_BY_BATCH = (
    "SELECT c.*, f.first_loaded_at, f.n_arrivals FROM " + _CURRENT + " c JOIN "
    "(SELECT review_id, min(loaded_at) AS first_loaded_at, "
    "count(DISTINCT loaded_at)::BIGINT AS n_arrivals FROM review_raw GROUP BY review_id) f "
    "USING (review_id)"
)

RAW_NULL_PROFILE = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_null "
    "FROM review_raw"
    for c in (
        "review_id", "product_id", "user_id", "profile_name", "helpful_num", "helpful_den",
        "score", "time_s", "summary", "review_text", "loaded_at",
    )
)

ROWS_MISSING_NAME_OR_SUMMARY = """
SELECT review_id, loaded_at, 'profile_name' AS missing_column FROM review_raw
WHERE profile_name IS NULL
UNION ALL
SELECT review_id, loaded_at, 'summary' FROM review_raw WHERE summary IS NULL
"""

COUNT_TILDE_VALUES = """
SELECT count(*) FILTER (WHERE contains(product_id, '~'))::BIGINT AS n_product_rows,
       count(DISTINCT product_id) FILTER (WHERE contains(product_id, '~'))::BIGINT AS n_products,
       count(*) FILTER (WHERE contains(user_id, '~'))::BIGINT AS n_user_rows
FROM review_raw
"""

DISTINCT_REVIEW_YEARS = (
    "SELECT review_year, count(*)::BIGINT AS n_reviews FROM review_prepared GROUP BY review_year"
)

COUNT_DISTINCT_USERS = (
    "SELECT (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT "
    "AS n_users FROM review_prepared"
)

YEARLY_REVIEW_PROFILE = """
SELECT review_year, count(*)::BIGINT AS n_reviews, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT product_id)::BIGINT AS n_products,
       count(*) FILTER (WHERE score >= 4)::BIGINT AS n_liked
FROM review_prepared WHERE review_year IS NOT NULL GROUP BY review_year
"""

HALVE_REVIEWS = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (ORDER BY review_id) AS rn FROM review_prepared)
WHERE rn <= (SELECT count(*) - count(*) // 2 FROM review_prepared)
"""


def _copies(doublings: int, label: str | None) -> str:
    tag = f"'{label}' AS size_label, " if label else ""
    return f"""
SELECT {tag}review_id + c * (SELECT max(review_id) - min(review_id) + 1 FROM review_prepared)
         AS review_id,
       product_id, user_id, helpful_num, helpful_den, score,
       (review_year + bit_count(c::INTEGER))::INTEGER AS review_year, review_text
FROM review_prepared, range(0, {2 ** doublings}) t(c)
"""


REPLICATE_REVIEWS = _copies(2, None)

RESIZE_REVIEW_SETS = (
    "SELECT 'half' AS size_label, * FROM (" + HALVE_REVIEWS + ") UNION ALL "
    + _copies(1, "double") + " UNION ALL " + _copies(2, "quadruple")
)

EXPORT_TOP_WORDS_DELIMITED = (
    "SELECT concat_ws(',', coalesce(review_year::VARCHAR, '\\N'), coalesce(product_id, '\\N'), "
    "coalesce(n_reviews::VARCHAR, '\\N'), coalesce(word, '\\N'), "
    "coalesce(word_count::VARCHAR, '\\N')) AS line FROM (" + TOP_PRODUCTS_TOP_WORDS + ")"
)

EXPORT_APPRECIATION_TEXT = (
    "SELECT user_id || chr(9) || printf('%.6f', appreciation) AS line FROM ("
    + USER_APPRECIATION
    + ")"
)

EXPORT_AFFINITY_GROUPS_TEXT = (
    "SELECT array_to_string(users, ',') || chr(9) || array_to_string(products, ',') AS line "
    "FROM (" + AFFINITY_GROUPS + ")"
)

EXPORT_PREPARED_CSV = "SELECT * FROM review_prepared"


def _frequent_sets(k: int) -> str:
    names = [f"t{i}" for i in range(k)]
    joins = " ".join(
        f"JOIN l {names[i]} ON {names[i]}.u = t0.u AND {names[i - 1]}.p < {names[i]}.p"
        for i in range(1, k)
    )
    items = ", ".join(f"{n}.p" for n in names)
    return (
        f"SELECT [{items}] AS products, {k} AS n_products, count(*)::BIGINT AS support "
        f"FROM l t0 {joins} GROUP BY ALL HAVING count(*) >= (SELECT ms FROM s)"
    )


FREQUENT_LIKED_PRODUCT_SETS = (
    "WITH l AS (SELECT DISTINCT user_id AS u, product_id AS p FROM ("
    + _LIKE_ROWS.format(src="review_prepared")
    + ")), s AS (SELECT greatest(2, ceil(0.0005 * count(DISTINCT u)))::BIGINT AS ms FROM l) "
    + " UNION ALL ".join(_frequent_sets(k) for k in (2, 3, 4))
)

DISTINCTIVE_PRODUCT_WORDS = (
    "WITH words AS (" + _WORDS.format(src="review_prepared", where_word="WHERE w <> ''") + "), "
    "top AS (SELECT review_year, product_id FROM (" + REVIEW_COUNTS_PER_YEAR_PRODUCT + ") WHERE year_rank <= 10), "
    """
own AS (SELECT review_year, product_id, word, count(*) AS word_count
        FROM words JOIN top USING (review_year, product_id) GROUP BY ALL),
p AS (SELECT review_year, product_id, sum(word_count)::HUGEINT AS p FROM own GROUP BY ALL),
y AS (SELECT review_year, count(*)::HUGEINT AS y FROM words GROUP BY ALL),
yw AS (SELECT review_year, word, count(*) AS year_count FROM words GROUP BY ALL),
ranked AS (
  SELECT *, word_count * y - year_count * p AS over_,
         row_number() OVER (PARTITION BY review_year, product_id ORDER BY word_count * y - year_count * p DESC, word DESC) AS r
  FROM own JOIN p USING (review_year, product_id) JOIN y USING (review_year) JOIN yw USING (review_year, word))
SELECT review_year, product_id, word, word_count, year_count, over_::DOUBLE / y::DOUBLE AS excess, r::INTEGER AS word_rank
FROM ranked WHERE r <= 5 AND over_ > 0
"""
)

SIMILAR_PRODUCTS = """
WITH likes AS (SELECT DISTINCT user_id, product_id FROM review_prepared
               WHERE score >= 4 AND user_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM likes GROUP BY ALL),
pairs AS (SELECT a.product_id, b.product_id AS similar_id, count(*) AS n_shared
          FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.product_id <> b.product_id
          GROUP BY ALL HAVING count(*) >= 3),
scored AS (SELECT p.*, n_shared::DOUBLE / (n1.n + n2.n - n_shared) AS similarity
           FROM pairs p JOIN n n1 ON n1.product_id = p.product_id JOIN n n2 ON n2.product_id = similar_id)
SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id DESC)::INTEGER AS similarity_rank
FROM scored QUALIFY similarity_rank <= 10
"""

TRUSTED_PRODUCT_RATINGS = f"""
WITH trust AS (SELECT user_id, avg({_RATIO}) AS t FROM review_prepared WHERE user_id IS NOT NULL GROUP BY ALL)
SELECT product_id, count(*) AS n_reviews, avg(score) AS mean_score,
       sum(t * score) FILTER (WHERE t > 0) / sum(t) FILTER (WHERE t > 0) AS trusted_score
FROM review_prepared JOIN trust USING (user_id)
WHERE product_id IS NOT NULL AND score IS NOT NULL
GROUP BY ALL
"""

USER_LIKE_HISTORY = """
WITH latest AS (SELECT DISTINCT ON (review_id) * FROM review_raw ORDER BY review_id, loaded_at DESC)
SELECT user_id, list(product_id ORDER BY time_s ASC NULLS LAST, review_id) AS products,
       list(time_s ORDER BY time_s ASC NULLS LAST, review_id) AS times_s, count(*) AS n_likes
FROM latest WHERE score >= 4 AND user_id IS NOT NULL GROUP BY user_id
"""

PRODUCT_PRAISE_AND_COMPLAINTS = """
WITH r AS (SELECT product_id, score >= 4 AS good, review_text FROM review_prepared
           WHERE product_id IS NOT NULL AND score IS NOT NULL AND review_text IS NOT NULL),
n AS (SELECT product_id, count(*) FILTER (good) AS n_good, count(*) FILTER (NOT good) AS n_bad FROM r GROUP BY product_id),
w AS (SELECT product_id, word, count(*) FILTER (good) AS g, count(*) FILTER (NOT good) AS b
      FROM (SELECT product_id, good, unnest(string_split(review_text, ' ')) AS word FROM r) WHERE word <> '' GROUP BY product_id, word),
t AS (SELECT product_id, sum(g) AS gs, sum(b) AS bs FROM w GROUP BY product_id HAVING sum(g) > 0 AND sum(b) > 0),
leaning AS (SELECT product_id, word, g, b, g * bs - b * gs AS lean FROM w JOIN t USING (product_id)),
placed AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY lean DESC, word DESC) AS up,
                  row_number() OVER (PARTITION BY product_id ORDER BY lean, word DESC) AS down FROM leaning)
SELECT product_id, any_value(n_good) AS n_good, any_value(n_bad) AS n_bad,
       coalesce(list(word ORDER BY up) FILTER (lean > 0 AND up <= 5), []) AS praise_words,
       coalesce(list(g ORDER BY up) FILTER (lean > 0 AND up <= 5), []) AS praise_counts,
       coalesce(list(word ORDER BY down) FILTER (lean < 0 AND down <= 5), []) AS complaint_words,
       coalesce(list(b ORDER BY down) FILTER (lean < 0 AND down <= 5), []) AS complaint_counts
FROM placed JOIN n USING (product_id) GROUP BY product_id
"""

# The state of all reviews at the end of every month, and the users for whom it differs from the month before.
APPRECIATION_HISTORY = f"""
WITH v AS (SELECT DISTINCT review_id, loaded_at, user_id, {_RATIO} AS ratio, date_trunc('month', loaded_at)::DATE AS arrived FROM review_raw),
m AS (SELECT month, lead(month) OVER (ORDER BY month) AS next FROM (SELECT DISTINCT arrived AS month FROM v)),
s AS (SELECT * FROM m JOIN v ON arrived <= month
      QUALIFY row_number() OVER (PARTITION BY month, review_id ORDER BY loaded_at DESC) = 1),
changed AS (SELECT user_id, month FROM s WHERE arrived = month
            UNION SELECT o.user_id, o.next FROM s o JOIN s n ON n.month = o.next AND n.review_id = o.review_id WHERE n.loaded_at > o.loaded_at)
SELECT c.user_id, c.month, count(s.review_id) AS n_reviews, avg(s.ratio) AS appreciation
FROM changed c LEFT JOIN s USING (user_id, month) GROUP BY ALL
"""

BACKTEST_RECOMMENDATIONS = """
WITH latest AS (SELECT DISTINCT ON (review_id) * FROM review_raw ORDER BY review_id, loaded_at DESC),
l AS (SELECT user_id AS u, product_id AS p, min((time_s, review_id)) AS f FROM latest WHERE score >= 4 AND time_s IS NOT NULL GROUP BY ALL),
o AS (SELECT *, row_number() OVER (PARTITION BY u ORDER BY f DESC) AS back, count(*) OVER (PARTITION BY u) AS n FROM l),
k AS (SELECT u, p FROM o WHERE n = 1 OR back > 1),
t AS (SELECT u, p AS held, n - 1 AS n_known FROM o WHERE n > 1 AND back = 1),
pop AS (SELECT p, count(*) AS c FROM k GROUP BY p),
co AS (SELECT a.p, b.p AS q, count(*) AS c FROM k a JOIN k b ON a.u = b.u AND a.p <> b.p GROUP BY ALL),
popular AS (SELECT u, p, row_number() OVER (PARTITION BY u ORDER BY c DESC, p DESC)::INTEGER AS r
            FROM (SELECT u, p, c FROM t, pop) x ANTI JOIN k USING (u, p)),
co_liked AS (SELECT u, p, row_number() OVER (PARTITION BY u ORDER BY c DESC, p DESC)::INTEGER AS r
             FROM (SELECT t.u, co.q AS p, max(co.c) AS c FROM t JOIN k ON k.u = t.u JOIN co ON co.p = k.p GROUP BY ALL) x ANTI JOIN k USING (u, p))
SELECT t.u AS user_id, held AS held_out, n_known, a.r AS popular_rank, b.r AS co_liked_rank
FROM t LEFT JOIN popular a ON a.u = t.u AND a.p = held AND a.r <= 10 LEFT JOIN co_liked b ON b.u = t.u AND b.p = held AND b.r <= 10
"""

SCRIPTED_TOP_WORDS = f"""
WITH made AS (SELECT {_YEAR.format(t="time_s")} AS review_year, product_id, review_text FROM review_raw WHERE time_s IS NOT NULL),
counts AS (SELECT review_year, product_id, w, count(*) AS n
           FROM (SELECT review_year, product_id, unnest(string_split(review_text, ' ')) AS w FROM made) WHERE w <> '' GROUP BY ALL),
top AS (SELECT * FROM counts QUALIFY row_number() OVER (PARTITION BY review_year, product_id ORDER BY n DESC, w DESC) <= 5),
maps AS (SELECT review_year, product_id, map_from_entries(list(struct_pack(k := w, v := n))) AS top_words FROM top GROUP BY ALL)
SELECT k.review_year, k.product_id, k.n_rows, coalesce(top_words, MAP {{}}) AS top_words
FROM (SELECT review_year, product_id, count(*) AS n_rows FROM made GROUP BY ALL) k LEFT JOIN maps USING (review_year, product_id)
"""

REVIEWER_RETENTION = """
WITH r AS (SELECT DISTINCT user_id, review_year, review_id FROM review_prepared WHERE user_id IS NOT NULL AND review_year IS NOT NULL),
u AS (SELECT user_id, min(review_year) AS first_year, max(review_year) AS last_year FROM r GROUP BY ALL),
c AS (SELECT first_year, count(*) AS n_users, unnest(range(first_year, (SELECT max(review_year) FROM r) + 1))::INTEGER AS review_year
      FROM u GROUP BY first_year)
SELECT c.first_year, c.review_year, c.n_users, count(DISTINCT r.user_id) AS n_active, count(r.review_id) AS n_reviews,
       count(DISTINCT r.user_id) FILTER (WHERE u.last_year = r.review_year) AS n_last
FROM c LEFT JOIN (r JOIN u USING (user_id)) ON u.first_year = c.first_year AND r.review_year = c.review_year
GROUP BY ALL
"""


def _follows(k: int) -> str:
    """Users who like ``k`` products at rising times, as one table per product."""
    joined = " ".join(f"JOIN l l{i} ON l{i}.u = l1.u AND l{i}.t > l{i - 1}.t" for i in range(2, k + 1))
    return (
        f"SELECT [{', '.join(f'l{i}.p' for i in range(1, k + 1))}] AS products, {k}::INTEGER AS n_products, "
        f"count(DISTINCT l1.u) AS n_users FROM l l1 {joined} GROUP BY products HAVING n_users >= (SELECT least_users FROM s)"
    )


FREQUENT_LIKE_SEQUENCES = (
    "WITH latest AS (SELECT DISTINCT ON (review_id) * FROM review_raw ORDER BY review_id, loaded_at DESC), "
    "l AS (SELECT DISTINCT user_id AS u, product_id AS p, time_s AS t FROM latest WHERE score >= 4 AND time_s IS NOT NULL), "
    "s AS (SELECT greatest(2, ceil(count(DISTINCT u) / 2000.0)) AS least_users FROM l) "
    + " UNION ALL ".join(_follows(k) for k in (2, 3, 4))
)
