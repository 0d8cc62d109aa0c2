"""DuckDB statements that state what each query returns, used to test the Spark plans.

Every statement reads the raw tables registered as views under their names
(``business``, ``checkin``, ``review``, ``review_batch``, ``tip``,
``reviewer``) and returns the rows of the job of the same name. They are
written independently of the Spark code: plain CTEs that follow the
definitions, with no attention to performance. History validity dates are
returned as text, since 9999-12-31 does not fit a nanosecond timestamp.
"""

from __future__ import annotations

import re


def _norm(c: str) -> str:
    """Delete everything but ASCII letters and digits."""
    return f"regexp_replace({c}, '[^A-Za-z0-9]', '', 'g')"


def _ts(c: str) -> str:
    """Strict ``yyyy-MM-dd HH:mm:ss`` parse, NULL otherwise."""
    return (
        f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')"
        f" THEN try_strptime({c}, '%Y-%m-%d %H:%M:%S') END"
    )


def _date(c: str) -> str:
    return f"CAST({_ts(c)} AS DATE)"


# Cleaned reviews over a review source; ``{src}`` is a table or sub-query.
CLEAN_REVIEW_CTE = f"""
review_rows AS (
  SELECT {_norm('review_id')} AS review_id, {_norm('user_id')} AS user_id,
         {_norm('business_id')} AS business_id, stars,
         TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
         TRY_CAST(cool AS INTEGER) AS cool, text, {_ts('date')} AS review_date
  FROM {{src}}),
clean_review AS (
  SELECT DISTINCT * FROM review_rows
  WHERE stars >= 0 AND useful >= 0 AND funny >= 0 AND cool >= 0)"""

BUSINESS_ROWS_CTE = f"""
business_rows AS (
  SELECT {_norm('business_id')} AS business_id, name, address, {_norm('city')} AS city,
         {_norm('state')} AS state, {_norm('postal_code')} AS postal_code, stars,
         TRY_CAST(review_count AS INTEGER) AS review_count, {_norm('cat')} AS categories,
         CASE lower(regexp_replace(attributes.ByAppointmentOnly, '^\\s+|\\s+$', '', 'g'))
              WHEN 'true' THEN true WHEN 'false' THEN false END AS "ByAppointmentOnly"
  FROM (SELECT *, unnest(string_split(categories, ', ')) AS cat FROM business)),
clean_business AS (
  SELECT DISTINCT * FROM business_rows WHERE stars >= 0 AND review_count >= 0)"""

CHECKIN_COUNTS_CTE = f"""
checkin_counts AS (
  SELECT {_norm('business_id')} AS business_id, CAST(count(DISTINCT item) AS INTEGER) AS checkin_count
  FROM (SELECT business_id, unnest(string_split(date, ', ')) AS item FROM checkin)
  GROUP BY 1)"""

CLEAN_TIP_CTE = f"""
tip_rows AS (
  SELECT {_norm('user_id')} AS user_id, {_norm('business_id')} AS business_id, text,
         {_ts('date')} AS tip_date, TRY_CAST(compliment_count AS INTEGER) AS compliment_count
  FROM (SELECT DISTINCT user_id, business_id, text, date, compliment_count FROM tip)),
clean_tip AS (SELECT * FROM tip_rows WHERE compliment_count >= 0),
tip_counts AS (
  SELECT business_id, CAST(count(user_id) AS INTEGER) AS tip_count FROM clean_tip GROUP BY 1)"""

CLEAN_USER_CTE = f"""
user_rows AS (
  SELECT {_norm('user_id')} AS user_id, user_name,
         TRY_CAST(user_review_count AS INTEGER) AS user_review_count,
         {_date('member_since')} AS member_since, user_average_stars, elite,
         {_norm('friends')} AS friends, TRY_CAST(fans AS INTEGER) AS fans
  FROM (SELECT DISTINCT user_id, name AS user_name, review_count AS user_review_count, member_since,
                        average_stars AS user_average_stars, e AS elite, f AS friends, fans
        FROM (SELECT *, unnest(string_split(friends, ', ')) AS f
              FROM (SELECT *, unnest(string_split(elite, ', ')) AS e FROM reviewer)))),
clean_user AS (
  SELECT * FROM user_rows
  WHERE user_review_count >= 0 AND user_average_stars >= 0 AND fans >= 0),
user_dimension AS (SELECT DISTINCT user_id, user_name, member_since FROM clean_user)"""


def _wide_ctes(review_src: str) -> str:
    return ",".join(
        [
            CLEAN_REVIEW_CTE.replace("{src}", review_src),
            BUSINESS_ROWS_CTE,
            CHECKIN_COUNTS_CTE,
            CLEAN_TIP_CTE,
            CLEAN_USER_CTE,
            """
reviewer_counts AS (
  SELECT business_id, CAST(count(DISTINCT user_id) AS INTEGER) AS num_of_user_who_reviewed
  FROM clean_review GROUP BY 1),
business_dimension AS (
  SELECT DISTINCT business_id, name AS business_name, city, state, postal_code, stars, review_count, categories
  FROM clean_business),
pair_summary AS (
  SELECT user_id, business_id, avg(stars) AS avg_stars_single_user, max(review_date) AS latest_review_date
  FROM clean_review GROUP BY user_id, business_id),
wide AS (
  SELECT DISTINCT p.user_id, t.business_id, t.tip_count, c.checkin_count, r.num_of_user_who_reviewed,
         d.business_name, d.city, d.state, d.postal_code, d.stars, d.review_count, d.categories,
         p.avg_stars_single_user, p.latest_review_date, u.user_name, u.member_since
  FROM tip_counts t
  LEFT JOIN checkin_counts c ON c.business_id = t.business_id
  LEFT JOIN reviewer_counts r ON r.business_id = t.business_id
  LEFT JOIN business_dimension d ON d.business_id = t.business_id
  LEFT JOIN pair_summary p ON p.business_id = t.business_id
  LEFT JOIN user_dimension u ON u.user_id = p.user_id)""",
        ]
    )


BASE_REVIEWS = "review"
ALL_REVIEWS = (
    "(SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, NULL AS src_file FROM review_batch"
    " UNION ALL SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, src_file FROM review)"
)


def _with(review_src: str, body: str) -> str:
    return f"WITH {_wide_ctes(review_src)}\n{body}"


WIDE_COLUMN_LIST = (
    "user_id, business_id, tip_count, checkin_count, num_of_user_who_reviewed, business_name, city, state,"
    " postal_code, stars, review_count, categories, avg_stars_single_user, latest_review_date, user_name,"
    " member_since"
)

CLEAN_BUSINESS_SQL = _with(BASE_REVIEWS, "SELECT * FROM clean_business ORDER BY business_id")
BUSINESS_AUDIT_SQL = _with(
    BASE_REVIEWS,
    "SELECT count(*) FILTER (WHERE stars < 0) AS stars_negative_count,"
    " count(*) FILTER (WHERE review_count < 0) AS review_count_negative_count,"
    " count(*) FILTER (WHERE stars IS NULL) AS stars_null_count,"
    " count(*) FILTER (WHERE review_count IS NULL) AS review_count_null_count FROM business_rows",
)
CHECKIN_COUNTS_SQL = _with(BASE_REVIEWS, "SELECT * FROM checkin_counts ORDER BY business_id")
CLEAN_REVIEW_SQL = _with(BASE_REVIEWS, "SELECT * FROM clean_review ORDER BY business_id")
REVIEW_AUDIT_SQL = _with(
    BASE_REVIEWS,
    "SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} < 0) AS {c}_negative_count" for c in ["stars", "useful", "funny", "cool"])
    + ", "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_null_count" for c in ["stars", "useful", "funny", "cool"])
    + " FROM review_rows",
)
REVIEWER_COUNTS_SQL = _with(BASE_REVIEWS, "SELECT * FROM reviewer_counts ORDER BY business_id")
CLEAN_TIP_SQL = _with(BASE_REVIEWS, "SELECT * FROM clean_tip")
TIP_AUDIT_SQL = _with(
    BASE_REVIEWS,
    "SELECT count(*) FILTER (WHERE compliment_count < 0) AS compliment_count_negative_count,"
    " count(*) FILTER (WHERE compliment_count IS NULL) AS compliment_count_null_count FROM tip_rows",
)
TIP_COUNTS_SQL = _with(BASE_REVIEWS, "SELECT * FROM tip_counts ORDER BY business_id")
CLEAN_USER_SQL = _with(BASE_REVIEWS, "SELECT * FROM clean_user ORDER BY user_id")
USER_AUDIT_SQL = _with(
    BASE_REVIEWS,
    "SELECT "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} < 0) AS {c}_negative_count"
        for c in ["user_review_count", "user_average_stars", "fans"]
    )
    + ", "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL) AS {c}_null_count" for c in ["user_review_count", "user_average_stars", "fans"]
    )
    + " FROM user_rows",
)
BUSINESS_DIMENSION_SQL = _with(BASE_REVIEWS, "SELECT * FROM business_dimension")
USER_DIMENSION_SQL = _with(BASE_REVIEWS, "SELECT * FROM user_dimension")
PAIR_SUMMARY_SQL = _with(BASE_REVIEWS, "SELECT * FROM pair_summary")
WIDE_TABLE_SQL = _with(BASE_REVIEWS, f"SELECT {WIDE_COLUMN_LIST} FROM wide")
WIDE_FILL_MISSING_SQL = _with(
    BASE_REVIEWS,
    f"SELECT * REPLACE (coalesce(checkin_count, 0) AS checkin_count,"
    f" coalesce(num_of_user_who_reviewed, 0) AS num_of_user_who_reviewed) FROM (SELECT {WIDE_COLUMN_LIST} FROM wide)",
)
REVIEW_WITH_REVIEWER_COUNT_SQL = _with(
    BASE_REVIEWS,
    "SELECT cr.*, rc.num_of_user_who_reviewed FROM clean_review cr JOIN reviewer_counts rc USING (business_id)",
)
TIP_WITH_TIP_COUNT_SQL = _with(
    BASE_REVIEWS, "SELECT ct.*, tc.tip_count FROM clean_tip ct JOIN tip_counts tc USING (business_id)"
)
CONDITIONAL_UPDATE_SQL = _with(
    BASE_REVIEWS,
    "SELECT * REPLACE (CASE WHEN state = 'PA' AND review_count < 10 THEN 4.0 ELSE stars END AS stars)"
    " FROM clean_business",
)
APPEND_CONFORMED_SQL = _with(
    BASE_REVIEWS,
    f"SELECT * FROM clean_review UNION ALL SELECT review_id, user_id, business_id, stars,"
    f" TRY_CAST(useful AS INTEGER), TRY_CAST(funny AS INTEGER), TRY_CAST(cool AS INTEGER), text,"
    f" {_ts('date')} FROM review_batch WHERE batch_no = 1",
)
RAW_PROFILE_SQL = """
SELECT 'Business Dataset' AS dataset_name, count(*) AS num_rows,
       'business_id, name, address, city, state, postal_code, latitude, longitude, stars, review_count, is_open, attributes, categories, hours' AS column_names FROM business
UNION ALL SELECT 'Tip Dataset', count(*), 'user_id, business_id, text, date, compliment_count' FROM tip
UNION ALL SELECT 'Checkin Dataset', count(*), 'business_id, date' FROM checkin
UNION ALL SELECT 'User Dataset', count(*), 'user_id, name, review_count, member_since, useful, funny, cool, elite, friends, fans, average_stars' FROM reviewer
UNION ALL SELECT 'Review Dataset', count(*), 'review_id, user_id, business_id, stars, useful, funny, cool, text, date' FROM review"""
SHARD_RECONCILE_SQL = """
SELECT 'review' AS dataset, src_file, count(*) AS num_rows FROM review GROUP BY src_file
UNION ALL SELECT 'review', NULL, count(*) FROM review
UNION ALL SELECT 'user', src_file, count(*) FROM reviewer GROUP BY src_file
UNION ALL SELECT 'user', NULL, count(*) FROM reviewer"""
REVIEW_QUARANTINE_SQL = """
SELECT review_id, src_file, CASE
  WHEN stars IS NULL THEN 'null_stars' WHEN stars < 0 THEN 'negative_stars'
  WHEN TRY_CAST(useful AS INTEGER) IS NULL OR TRY_CAST(funny AS INTEGER) IS NULL
       OR TRY_CAST(cool AS INTEGER) IS NULL THEN 'null_votes'
  WHEN useful < 0 OR funny < 0 OR cool < 0 THEN 'negative_votes' END AS reason
FROM review
WHERE stars IS NULL OR stars < 0 OR TRY_CAST(useful AS INTEGER) IS NULL OR TRY_CAST(funny AS INTEGER) IS NULL
   OR TRY_CAST(cool AS INTEGER) IS NULL OR useful < 0 OR funny < 0 OR cool < 0"""
REVIEW_BOUND_OUTLIERS_SQL = """
SELECT review_id, src_file,
  CASE WHEN stars < 1 THEN 1.0 WHEN stars > 5 AND NOT isnan(stars) THEN 5.0 ELSE stars END AS stars,
  CASE WHEN useful < 0 THEN 0 WHEN useful > 100000 THEN 100000 ELSE useful END AS useful,
  CASE WHEN funny < 0 THEN 0 WHEN funny > 100000 THEN 100000 ELSE funny END AS funny,
  CASE WHEN cool < 0 THEN 0 WHEN cool > 100000 THEN 100000 ELSE cool END AS cool
FROM review"""
BUSINESS_BOUND_OUTLIERS_SQL = """
SELECT * FROM business
WHERE stars BETWEEN 1 AND 5 AND NOT isnan(stars) AND review_count BETWEEN 0 AND 10000000
  AND latitude BETWEEN -90 AND 90 AND NOT isnan(latitude) AND longitude BETWEEN -180 AND 180 AND NOT isnan(longitude)"""
BUSINESS_HOURS_FLAT_SQL = """
SELECT business_id, name, hours.Friday AS Friday_hours, hours.Monday AS Monday_hours,
       hours.Saturday AS Saturday_hours, hours.Sunday AS Sunday_hours, hours.Thursday AS Thursday_hours,
       hours.Tuesday AS Tuesday_hours, hours.Wednesday AS Wednesday_hours
FROM business"""


def _history_sql(body: str) -> str:
    base = _wide_ctes(BASE_REVIEWS)
    # The caught-up snapshot reuses the same CTE chain under prefixed names.
    caught_up = _wide_ctes(ALL_REVIEWS)
    names = [
        "review_rows", "clean_review", "business_rows", "clean_business", "checkin_counts", "tip_rows", "clean_tip",
        "tip_counts", "user_rows", "clean_user", "user_dimension", "reviewer_counts", "business_dimension",
        "pair_summary", "wide",
    ]
    for n in names:
        caught_up = re.sub(rf"\b{n}\b", f"b_{n}", caught_up)
    return f"""WITH {base}, {caught_up},
h AS (SELECT {WIDE_COLUMN_LIST}, DATE '2022-01-19' AS start_date, DATE '9999-12-31' AS end_date, true AS flag FROM wide),
b AS (SELECT {WIDE_COLUMN_LIST} FROM b_wide),
hk AS (SELECT user_id, business_id, categories, count(*) AS n, max(latest_review_date) AS lrd FROM h
       GROUP BY user_id, business_id, categories),
bk AS (SELECT user_id, business_id, categories, count(*) AS n FROM b GROUP BY user_id, business_id, categories),
cand AS (
  SELECT b.*, hk.n AS hn, hk.lrd AS hlrd FROM b
  JOIN bk ON b.user_id IS NOT DISTINCT FROM bk.user_id AND b.business_id IS NOT DISTINCT FROM bk.business_id
         AND b.categories IS NOT DISTINCT FROM bk.categories AND bk.n = 1
  LEFT JOIN hk ON b.user_id IS NOT DISTINCT FROM hk.user_id AND b.business_id IS NOT DISTINCT FROM hk.business_id
         AND b.categories IS NOT DISTINCT FROM hk.categories
  WHERE coalesce(hk.n, 0) <= 1),
changes AS (
  SELECT * FROM cand
  WHERE hn IS NULL OR latest_review_date > hlrd OR (hlrd IS NULL AND latest_review_date IS NOT NULL))
{body}"""


def _validity_text(sel: str) -> str:
    return f"SELECT {WIDE_COLUMN_LIST}, CAST(start_date AS VARCHAR) AS start_date, CAST(end_date AS VARCHAR) AS end_date, flag FROM ({sel})"


SCD2_INIT_SQL = f"WITH {_wide_ctes(BASE_REVIEWS)}\n" + _validity_text(
    f"SELECT {WIDE_COLUMN_LIST}, DATE '2022-01-19' AS start_date, DATE '9999-12-31' AS end_date, true AS flag FROM wide"
)
DETECT_CHANGES_SQL = _history_sql(f"SELECT {WIDE_COLUMN_LIST} FROM changes")

_CLOSED_H = """
SELECT h.* REPLACE (CASE WHEN c.hn IS NOT NULL THEN DATE '2022-04-15' ELSE h.end_date END AS end_date,
                    CASE WHEN c.hn IS NOT NULL THEN false ELSE h.flag END AS flag)
FROM h LEFT JOIN (SELECT * FROM changes WHERE hn = 1) c
  ON h.user_id IS NOT DISTINCT FROM c.user_id AND h.business_id IS NOT DISTINCT FROM c.business_id
 AND h.categories IS NOT DISTINCT FROM c.categories"""

MERGE_EXPIRE_INSERT_SQL = _history_sql(
    _validity_text(
        f"{_CLOSED_H} UNION ALL SELECT {WIDE_COLUMN_LIST}, DATE '2022-04-15', DATE '9999-12-31', true"
        f" FROM changes WHERE hn IS NULL"
    )
)
SCD2_APPLY_SQL = _history_sql(
    _validity_text(
        f"{_CLOSED_H} UNION ALL SELECT {WIDE_COLUMN_LIST}, DATE '2022-04-15', DATE '9999-12-31', true FROM changes"
    )
)


# --- reports ------------------------------------------------------------------------------------

def _mean_not_nan(c: str) -> str:
    return f"avg(CASE WHEN NOT isnan({c}) THEN {c} END)"


BUSINESS_RATING_SUMMARY_SQL = _with(
    BASE_REVIEWS,
    f"SELECT business_id, count(*) AS reviews, count(DISTINCT user_id) AS reviewers, {_mean_not_nan('stars')} AS mean_stars,"
    " min(review_date) AS first_review, max(review_date) AS last_review FROM clean_review GROUP BY business_id",
)
MONTHLY_REVIEW_VOLUME_SQL = _with(
    BASE_REVIEWS,
    f"SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month, count(*) AS reviews,"
    f" {_mean_not_nan('stars')} AS mean_stars FROM clean_review WHERE review_date IS NOT NULL GROUP BY ALL",
)
STARS_HISTOGRAM_SQL = _with(
    BASE_REVIEWS,
    "SELECT business_id, "
    + ", ".join(f"count(*) FILTER (WHERE stars = {v}.0) AS stars_{v}" for v in range(1, 6))
    + ", count(*) FILTER (WHERE stars IS NULL OR isnan(stars) OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0)) AS stars_other"
    " FROM clean_review GROUP BY business_id",
)
CITY_CATEGORY_TOP_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT city, categories, rank, business_id, rating, reviews FROM (
  SELECT p.city, p.categories, p.business_id, s.rating, s.reviews,
         CAST(row_number() OVER (PARTITION BY p.city, p.categories
              ORDER BY s.rating DESC NULLS LAST, s.reviews DESC, p.business_id) AS INTEGER) AS rank
  FROM (SELECT DISTINCT city, categories, business_id FROM business_dimension) p
  JOIN (SELECT business_id, {_mean_not_nan('stars')} AS rating, count(*) AS reviews FROM clean_review
        GROUP BY business_id HAVING count(*) >= 10) s USING (business_id))
WHERE rank <= 3""",
)
TOP_REVIEWERS_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT CAST(row_number() OVER (ORDER BY reviews DESC, user_id) AS INTEGER) AS rank, user_id, reviews, businesses, mean_stars
FROM (SELECT user_id, count(*) AS reviews, count(DISTINCT business_id) AS businesses, {_mean_not_nan('stars')} AS mean_stars
      FROM clean_review WHERE user_id IS NOT NULL GROUP BY user_id)
ORDER BY reviews DESC, user_id LIMIT 100""",
)
CATEGORY_STATS_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT c.categories, c.businesses, c.mean_listed_stars, coalesce(r.reviews, 0) AS reviews
FROM (SELECT categories, count(DISTINCT business_id) AS businesses, {_mean_not_nan('stars')} AS mean_listed_stars
      FROM clean_business GROUP BY categories) c
LEFT JOIN (SELECT m.categories, CAST(count(*) AS BIGINT) AS reviews
           FROM (SELECT DISTINCT categories, business_id FROM clean_business) m
           JOIN clean_review USING (business_id) GROUP BY m.categories) r USING (categories)""",
)
STATE_CITY_ROLLUP_SQL = f"""
WITH b AS (SELECT {_norm('business_id')} AS business_id, {_norm('state')} AS state, {_norm('city')} AS city FROM business)
SELECT 'city' AS level, state, city, count(DISTINCT business_id) AS businesses FROM b GROUP BY state, city
UNION ALL SELECT 'state', state, NULL, count(DISTINCT business_id) FROM b GROUP BY state
UNION ALL SELECT 'all', NULL, NULL, count(DISTINCT business_id) FROM b"""
CHECKIN_EVENTS_SQL = f"""
SELECT DISTINCT {_norm('business_id')} AS business_id, {_ts('item')} AS checkin_time
FROM (SELECT business_id, unnest(string_split(date, ', ')) AS item FROM checkin)
WHERE {_ts('item')} IS NOT NULL"""
CHECKIN_HOUR_PROFILE_SQL = f"""
SELECT business_id, CAST(isodow(checkin_time) AS INTEGER) AS weekday, CAST(hour(checkin_time) AS INTEGER) AS hour,
       count(*) AS checkins
FROM ({CHECKIN_EVENTS_SQL}) GROUP BY ALL"""
CHECKIN_SPAN_SQL = f"""
SELECT business_id, min(checkin_time) AS first_checkin, max(checkin_time) AS last_checkin, count(*) AS checkins,
       count(DISTINCT CAST(checkin_time AS DATE)) AS active_days,
       CAST(date_diff('day', min(CAST(checkin_time AS DATE)), max(CAST(checkin_time AS DATE))) AS INTEGER) AS span_days
FROM ({CHECKIN_EVENTS_SQL}) GROUP BY business_id"""
USER_REVIEW_COUNT_GAP_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT u.user_id, u.claimed, coalesce(f.found, 0) AS found, u.claimed - coalesce(f.found, 0) AS gap
FROM (SELECT {_norm('user_id')} AS user_id, max(review_count) AS claimed FROM reviewer GROUP BY 1) u
LEFT JOIN (SELECT user_id, count(*) AS found FROM clean_review GROUP BY user_id) f USING (user_id)""",
)
BUSINESS_REVIEW_COUNT_GAP_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT b.business_id, b.listed, coalesce(f.found, 0) AS found, b.listed - coalesce(f.found, 0) AS gap
FROM (SELECT {_norm('business_id')} AS business_id, max(review_count) AS listed FROM business GROUP BY 1) b
LEFT JOIN (SELECT business_id, count(*) AS found FROM clean_review GROUP BY business_id) f USING (business_id)""",
)
REVIEW_TEXT_STATS_SQL = _with(
    BASE_REVIEWS,
    """SELECT business_id, count(*) AS reviews,
       count(*) FILTER (WHERE text IS NULL OR regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*')) AS empty_texts,
       avg(length(text)) FILTER (WHERE NOT (text IS NULL OR regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*'))) AS mean_chars,
       CAST(max(length(text)) FILTER (WHERE NOT (text IS NULL OR regexp_full_match(text, '[ \\t\\n\\x0B\\f\\r]*'))) AS INTEGER) AS max_chars
FROM clean_review GROUP BY business_id""",
)
TIP_COMPLIMENT_SUMMARY_SQL = _with(
    BASE_REVIEWS,
    "SELECT business_id, count(*) AS tips, CAST(sum(compliment_count) AS BIGINT) AS compliments,"
    " count(DISTINCT user_id) AS tippers, max(tip_date) AS last_tip FROM clean_tip GROUP BY business_id",
)
BUSINESS_GEO_GRID_SQL = f"""
SELECT CAST(floor(latitude * 10.0) AS INTEGER) AS lat_cell, CAST(floor(longitude * 10.0) AS INTEGER) AS lon_cell,
       count(DISTINCT {_norm('business_id')}) AS businesses,
       avg(stars) FILTER (WHERE stars IS NOT NULL AND NOT isnan(stars) AND stars >= 0) AS mean_stars
FROM business WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2"""
LIKELY_DUPLICATE_BUSINESSES_SQL = """
SELECT name_key, address_key, list_sort(list(business_id)) AS business_ids, count(*) AS id_count
FROM (SELECT DISTINCT regexp_replace(lower(name), '[^a-z0-9]', '', 'g') AS name_key,
             regexp_replace(lower(address), '[^a-z0-9]', '', 'g') AS address_key, business_id
      FROM business WHERE name IS NOT NULL AND address IS NOT NULL)
WHERE address_key <> '' GROUP BY name_key, address_key HAVING count(*) >= 2"""

_ELITE_YEARS = f"""
SELECT DISTINCT {_norm('user_id')} AS user_id,
       CASE WHEN regexp_full_match(item, '[0-9]{{4}}') THEN CAST(item AS INTEGER) WHEN item = '20,20' THEN 2020 END AS year
FROM (SELECT user_id, unnest(string_split(elite, ', ')) AS item FROM reviewer WHERE elite IS NOT NULL)"""
ELITE_YEAR_COUNTS_SQL = f"""
SELECT year, count(DISTINCT user_id) AS elite_users FROM ({_ELITE_YEARS}) WHERE year IS NOT NULL GROUP BY year"""
USER_COHORTS_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT CAST(j.join_year AS INTEGER) AS join_year, count(*) AS users, count(r.n) AS reviewing_users,
       CAST(coalesce(sum(r.n), 0) AS BIGINT) AS reviews
FROM (SELECT {_norm('user_id')} AS user_id, min(year({_ts('member_since')})) AS join_year FROM reviewer GROUP BY 1
      HAVING min(year({_ts('member_since')})) IS NOT NULL) j
LEFT JOIN (SELECT user_id, count(*) AS n FROM clean_review WHERE user_id IS NOT NULL GROUP BY user_id) r USING (user_id)
GROUP BY j.join_year""",
)
ELITE_REVIEW_SHARE_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT business_id, count(*) AS reviews, count(e.year) AS elite_reviews,
       count(e.year) / count(*) AS elite_share
FROM (SELECT business_id, user_id, year(review_date) AS y FROM clean_review
      WHERE user_id IS NOT NULL AND review_date IS NOT NULL) r
LEFT JOIN ({_ELITE_YEARS}) e ON e.user_id = r.user_id AND e.year = r.y
GROUP BY business_id""",
)
ID_COLLISIONS_SQL = f"""
SELECT entity, normalised_id, list_sort(list(raw_id)) AS raw_ids, count(*) AS raw_count FROM (
  SELECT DISTINCT 'business' AS entity, business_id AS raw_id, {_norm('business_id')} AS normalised_id FROM business WHERE business_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'user', user_id, {_norm('user_id')} FROM reviewer WHERE user_id IS NOT NULL
  UNION ALL SELECT DISTINCT 'review', review_id, {_norm('review_id')} FROM review WHERE review_id IS NOT NULL)
GROUP BY entity, normalised_id HAVING count(*) >= 2"""


def _orphans(source: str, column: str, ref: str, table: str, key: str) -> str:
    return (
        f"SELECT '{source}' AS source, '{ref}' AS ref, id, count(*) AS rows FROM"
        f" (SELECT {_norm(column)} AS id FROM {source}) s"
        f" WHERE id IS NOT NULL AND id NOT IN (SELECT {_norm(key)} FROM {table} WHERE {key} IS NOT NULL) GROUP BY id"
    )


ORPHAN_REFERENCES_SQL = "\nUNION ALL ".join(
    [
        _orphans("review", "business_id", "business", "business", "business_id"),
        _orphans("tip", "business_id", "business", "business", "business_id"),
        _orphans("checkin", "business_id", "business", "business", "business_id"),
        _orphans("review", "user_id", "user", "reviewer", "user_id"),
        _orphans("tip", "user_id", "user", "reviewer", "user_id"),
    ]
)
REVIEW_ID_CONFLICTS_SQL = """
SELECT review_id, count(*) AS versions, CAST(sum(n) AS BIGINT) AS rows
FROM (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n FROM review GROUP BY ALL)
GROUP BY review_id HAVING count(*) >= 2"""
LATE_BATCH_ROWS_SQL = f"""
WITH b AS (SELECT review_id, batch_no, received_at, {_ts('date')} AS review_time FROM review_batch),
base AS (SELECT review_id, max({_ts('date')}) AS t FROM review GROUP BY review_id)
SELECT b.review_id, b.batch_no, b.received_at, b.review_time,
       greatest(base.t, (SELECT max(e.review_time) FROM b e WHERE e.review_id = b.review_id AND e.received_at < b.received_at)) AS known_latest
FROM b LEFT JOIN base USING (review_id)
WHERE b.review_time < greatest(base.t, (SELECT max(e.review_time) FROM b e WHERE e.review_id = b.review_id AND e.received_at < b.received_at))"""

_EDGES = f"""
SELECT DISTINCT {_norm('user_id')} AS user_id, {_norm('item')} AS friend_id
FROM (SELECT user_id, unnest(string_split(friends, ', ')) AS item FROM reviewer WHERE friends IS NOT NULL)
WHERE item NOT IN ('None', '')"""
FRIEND_EDGES_SQL = f"SELECT * FROM ({_EDGES}) WHERE user_id <> '' AND friend_id <> '' AND user_id <> friend_id"
FRIEND_DEGREE_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL}),
o AS (SELECT user_id, count(*) AS out_degree FROM e GROUP BY user_id),
i AS (SELECT friend_id AS user_id, count(*) AS in_degree FROM e GROUP BY friend_id)
SELECT coalesce(o.user_id, i.user_id) AS user_id, coalesce(out_degree, 0) AS out_degree, coalesce(in_degree, 0) AS in_degree
FROM o FULL JOIN i ON o.user_id = i.user_id"""
MUTUAL_FRIENDS_SQL = f"""
WITH e AS ({FRIEND_EDGES_SQL})
SELECT a.user_id AS user_a, a.friend_id AS user_b FROM e a JOIN e b ON a.user_id = b.friend_id AND a.friend_id = b.user_id
WHERE a.user_id < a.friend_id"""
FRIEND_CO_REVIEWS_SQL = _with(
    BASE_REVIEWS,
    f"""SELECT r.user_id, r.business_id, count(DISTINCT e.friend_id) AS friends_reviewed
FROM (SELECT DISTINCT user_id, business_id FROM clean_review WHERE user_id IS NOT NULL) r
JOIN ({FRIEND_EDGES_SQL}) e ON e.user_id = r.user_id
JOIN (SELECT DISTINCT user_id, business_id FROM clean_review WHERE user_id IS NOT NULL) f
  ON f.user_id = e.friend_id AND f.business_id = r.business_id
GROUP BY r.user_id, r.business_id""",
)
STREAM_REVIEWER_COUNTS_SQL = _with(ALL_REVIEWS, "SELECT * FROM reviewer_counts")
WIDE_TABLE_INCREMENTAL_SQL = _with(
    ALL_REVIEWS.replace("FROM review_batch", "FROM review_batch WHERE batch_no <= 3"),
    f"SELECT {WIDE_COLUMN_LIST} FROM wide",
)



# --- more statements --------------------------------------------------------------------------

EXPORT_SNAPSHOT_SQL = SCD2_INIT_SQL
END_TO_END_RUN_SQL = SCD2_APPLY_SQL

_TRACKED = [c.strip() for c in WIDE_COLUMN_LIST.split(",") if c.strip() not in ("user_id", "business_id", "categories")]


def _differs_sql(c: str) -> str:
    if c == "avg_stars_single_user":
        return f"round(b.{c}, 6) IS DISTINCT FROM round(o.{c}, 6)"
    return f"b.{c} IS DISTINCT FROM o.{c}"


SCD2_APPLY_ATTRIBUTES_SQL = _history_sql(
    _validity_text(
        f"""SELECT h.* REPLACE (CASE WHEN c.k IS NOT NULL THEN DATE '2022-04-15' ELSE h.end_date END AS end_date,
                    CASE WHEN c.k IS NOT NULL THEN false ELSE h.flag END AS flag)
FROM h LEFT JOIN (SELECT DISTINCT user_id, business_id, categories, 1 AS k FROM attr_changes WHERE hn = 1) c
  ON h.user_id IS NOT DISTINCT FROM c.user_id AND h.business_id IS NOT DISTINCT FROM c.business_id
 AND h.categories IS NOT DISTINCT FROM c.categories
UNION ALL SELECT {WIDE_COLUMN_LIST}, DATE '2022-04-15', DATE '9999-12-31', true FROM attr_changes"""
    )
)
SCD2_APPLY_ATTRIBUTES_SQL = SCD2_APPLY_ATTRIBUTES_SQL.replace(
    "changes AS (",
    f"""attr_changes AS (
  SELECT b.* FROM cand b LEFT JOIN h o
    ON b.hn = 1 AND b.user_id IS NOT DISTINCT FROM o.user_id AND b.business_id IS NOT DISTINCT FROM o.business_id
   AND b.categories IS NOT DISTINCT FROM o.categories
  WHERE b.hn IS NULL OR {' OR '.join(_differs_sql(c) for c in _TRACKED)}),
changes AS (""",
    1,
)


def _day_minutes(day: str) -> tuple[str, str]:
    v = f"hours.{day}"
    pat = "'^([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})$'"
    g = [f"TRY_CAST(regexp_extract({v}, {pat}, {i}) AS INTEGER)" for i in range(1, 5)]
    valid = f"(regexp_matches({v}, {pat}) AND {g[0]} <= 23 AND {g[2]} <= 23 AND {g[1]} <= 59 AND {g[3]} <= 59)"
    start, end = f"({g[0]} * 60 + {g[1]})", f"({g[2]} * 60 + {g[3]})"
    minutes = f"CASE WHEN {v} IS NULL THEN 0 WHEN {valid} THEN CASE WHEN {end} > {start} THEN {end} - {start} ELSE {end} - {start} + 1440 END END"
    open_day = f"CASE WHEN {v} IS NOT NULL AND {valid} THEN 1 ELSE 0 END"
    return minutes, open_day


_DAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
BUSINESS_WEEKLY_HOURS_SQL = (
    "SELECT business_id, CAST(" + " + ".join(_day_minutes(d)[1] for d in _DAYS) + " AS INTEGER) AS open_days, CAST("
    + " + ".join(f"({_day_minutes(d)[0]})" for d in _DAYS) + " AS INTEGER) AS weekly_minutes FROM business WHERE hours IS NOT NULL"
)
FREQUENT_CATEGORIES_SQL = f"""
WITH items AS (SELECT {_norm('c')} AS categories FROM (SELECT unnest(string_split(categories, ', ')) AS c FROM business)),
counts AS (SELECT categories, count(*) AS count_estimate FROM items GROUP BY categories)
SELECT * FROM counts WHERE count_estimate >= 0.01 * (SELECT count(*) FROM items)"""
STREAM_HOURLY_REVIEWS_SQL = f"""
WITH r AS (SELECT {_norm('business_id')} AS business_id, {_ts('date')} AS t, received_at FROM review_batch
           WHERE {_ts('date')} IS NOT NULL),
k AS (SELECT r.*, (SELECT max(e.t) FROM r e WHERE e.received_at < r.received_at) AS m FROM r)
SELECT business_id, date_trunc('hour', t) AS window_start, count(*) AS reviews
FROM k WHERE m IS NULL OR t >= m - INTERVAL 2 DAY GROUP BY ALL"""
ENTITY_ROUNDTRIP_SQL = _with(
    BASE_REVIEWS,
    """SELECT 'business' AS entity, count(*) AS num_rows, true AS same_content FROM clean_business
UNION ALL SELECT 'checkin', count(*), true FROM checkin_counts
UNION ALL SELECT 'review', count(*), true FROM clean_review
UNION ALL SELECT 'tip', count(*), true FROM clean_tip
UNION ALL SELECT 'user', count(*), true FROM clean_user""",
)


def all_reference_sql() -> dict[str, str]:
    """Query name -> DuckDB statement, for every query this module states."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }


def reference_sql(name: str) -> str:
    return all_reference_sql()[name]
