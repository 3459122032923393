"""DuckDB SQL stating what each report returns, used to test the Spark plans.

Each constant is a complete query over the raw tables ``business_lines``,
``review_lines``, ``rating_lines`` and ``user_profiles`` (registered as views
under those names).  The shared prelude parses and validates the lines with
the same rules as ``reviewlens.sources``; the per-report part states the
result directly, without the Spark plan's partial aggregations, broadcasts
or checkpoints.
"""

from __future__ import annotations

# White space as Python's str.isspace() sees it, as an RE2 character class.
_WS = r"[\t\n\x0B\f\r\x{1C}-\x{1F} \x{85}\p{Z}]"
_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"

PRELUDE = f"""
WITH
b_split AS (
  SELECT file, "offset", line,
         string_split(regexp_replace(line, '\\^+$', ''), '^') AS f
  FROM business_lines
),
b_class AS (
  SELECT *, CASE
      WHEN line IS NULL OR regexp_full_match(line, '{_WS}*') THEN 'blank'
      WHEN line = 'business_id^full_address^categories' THEN 'header'
      WHEN len(f) < 2 THEN 'too_few_fields'
    END AS reason
  FROM b_split
),
business AS (
  SELECT file, "offset", f[1] AS business_id, f[2] AS full_address, f[3] AS categories
  FROM b_class WHERE reason IS NULL
),
r_split AS (
  SELECT file, "offset", line,
         string_split(regexp_replace(line, '\\^+$', ''), '^') AS f
  FROM review_lines
),
r_class AS (
  SELECT *, CASE
      WHEN line IS NULL OR regexp_full_match(line, '{_WS}*') THEN 'blank'
      WHEN line = 'review_id^user_id^business_id^stars' THEN 'header'
      WHEN len(f) < 4 THEN 'too_few_fields'
      WHEN NOT coalesce(regexp_full_match(
             regexp_replace(f[4], '^{_WS}+|{_WS}+$', '', 'g'), '{_DECIMAL}'), false)
        THEN 'bad_stars'
    END AS reason
  FROM r_split
),
reviews AS (
  SELECT file, "offset", f[1] AS review_id, f[2] AS user_id, f[3] AS business_id,
         f[4] AS stars,
         CAST(regexp_replace(f[4], '^{_WS}+|{_WS}+$', '', 'g') AS FLOAT) AS rating,
         CAST(regexp_replace(f[4], '^{_WS}+|{_WS}+$', '', 'g') AS DOUBLE) AS stars_value
  FROM r_class WHERE reason IS NULL
),
t_split AS (
  SELECT file, "offset", line,
         regexp_split_to_array(regexp_replace(line, '{_WS}+$', ''), '{_WS}+') AS f
  FROM rating_lines
),
t_class AS (
  SELECT *, CASE
      WHEN line IS NULL OR regexp_full_match(line, '{_WS}*') THEN 'blank'
      WHEN len(f) < 2 THEN 'too_few_fields'
      WHEN NOT coalesce(regexp_full_match(
             regexp_replace(f[2], '^{_WS}+|{_WS}+$', '', 'g'), '{_DECIMAL}'), false)
        THEN 'bad_rating'
    END AS reason
  FROM t_split
),
saved_ratings AS (
  SELECT file, "offset", f[1] AS business_id, CAST(f[2] AS FLOAT) AS avg_rating
  FROM t_class WHERE reason IS NULL
),
ratings AS (
  SELECT business_id, CAST(avg(stars_value) AS FLOAT) AS avg_rating, count(*) AS n_reviews
  FROM reviews GROUP BY business_id
),
ranked AS (
  SELECT business_id, avg_rating, n_reviews,
         row_number() OVER (ORDER BY avg_rating DESC, business_id) AS pos
  FROM ratings
),
chosen_business AS (
  SELECT business_id, full_address, categories, n_lines, n_variants FROM (
    SELECT business_id, full_address, categories,
           count(*) OVER (PARTITION BY business_id) AS n_lines,
           row_number() OVER (PARTITION BY business_id
                              ORDER BY full_address DESC NULLS LAST,
                                       categories DESC NULLS LAST) AS pick
    FROM business
  ) AS b
  JOIN (SELECT business_id AS vid, count(*) AS n_variants FROM (
          SELECT DISTINCT business_id, full_address, categories FROM business) GROUP BY 1) AS v
    ON v.vid = b.business_id
  WHERE pick = 1
),
categories_of AS (
  SELECT DISTINCT business_id, c AS category FROM (
    SELECT business_id,
           unnest(string_split(
             regexp_replace(regexp_replace(categories, '^\\[', ''), '\\]$', ''), ',')) AS c0
    FROM chosen_business
  ) AS x, LATERAL (SELECT regexp_replace(c0, '^{_WS}+|{_WS}+$', '', 'g') AS c) AS y
  WHERE c <> ''
),
deduped_reviews AS (
  SELECT review_id, user_id, business_id, stars, rating, stars_value, file, "offset", n_lines
  FROM (
    SELECT *, count(*) OVER (PARTITION BY review_id) AS n_lines,
           row_number() OVER (PARTITION BY review_id ORDER BY file DESC, "offset" DESC) AS pick
    FROM reviews
  ) WHERE pick = 1
)
"""


def _q(body: str) -> str:
    return PRELUDE + body.strip() + "\n"


SCAN_BUSINESS_SQL = _q("SELECT * FROM business")

SCAN_REVIEWS_SQL = _q(
    "SELECT file, \"offset\", review_id, user_id, business_id, stars, rating FROM reviews"
)

SCAN_RATINGS_SQL = _q("SELECT * FROM saved_ratings")

VALIDATE_BUSINESS_LINES_SQL = _q(
    "SELECT file, \"offset\", line, reason FROM b_class WHERE reason IS NOT NULL"
)

VALIDATE_REVIEW_LINES_SQL = _q(
    "SELECT file, \"offset\", line, reason FROM r_class WHERE reason IS NOT NULL"
)

AVG_RATING_SQL = _q("SELECT business_id, avg_rating, n_reviews FROM ratings")

TOP_RATED_BUSINESSES_SQL = _q(
    "SELECT CAST(pos AS INTEGER) AS rank, business_id FROM ranked WHERE pos <= 10 ORDER BY pos"
)

RANK_BUSINESSES_SQL = _q("SELECT business_id, avg_rating, CAST(pos AS BIGINT) AS rank FROM ranked")

TOP_FROM_SAVED_RATINGS_SQL = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_rating
FROM saved_ratings
ORDER BY avg_rating DESC, business_id
LIMIT 10
"""
)

TOP_RATED_MIN_REVIEWS_SQL = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_rating, n_reviews
FROM ratings WHERE n_reviews >= 5
ORDER BY rank LIMIT 10
"""
)

MOST_REVIEWED_BUSINESSES_SQL = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY n_reviews DESC, business_id) AS INTEGER) AS rank,
       business_id, n_reviews
FROM ratings ORDER BY rank LIMIT 10
"""
)

BUSINESS_REVIEW_STATS_SQL = _q(
    """
SELECT business_id, count(*) AS n_reviews, count(DISTINCT user_id) AS n_users,
       CAST(avg(stars_value) AS FLOAT) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM reviews GROUP BY business_id
"""
)

STARS_HISTOGRAM_SQL = _q(
    "SELECT business_id, rating, count(*) AS n_reviews FROM reviews GROUP BY business_id, rating"
)

USER_REVIEW_STATS_SQL = _q(
    """
SELECT user_id, count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       CAST(avg(stars_value) AS FLOAT) AS avg_given
FROM reviews GROUP BY user_id
"""
)

BUSINESSES_IN_PLACE_SQL = _q(
    "SELECT business_id FROM business WHERE contains(full_address, 'Palo Alto')"
)

REVIEWS_IN_PLACE_SQL = _q(
    """
SELECT user_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Stanford'))
"""
)

TOP_RATED_IN_PLACE_SQL = _q(
    """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, business_id) AS INTEGER) AS rank,
       business_id, avg_rating, n_reviews
FROM ratings
WHERE business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Palo Alto'))
ORDER BY rank LIMIT 10
"""
)

REVIEWERS_IN_PLACE_NAMED_SQL = _q(
    """
SELECT r.user_id, u.name, r.stars
FROM reviews AS r LEFT JOIN user_profiles AS u ON u.user_id = r.user_id
WHERE r.business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Stanford'))
"""
)

PLACE_REVIEWS_PER_USER_SQL = _q(
    """
SELECT user_id, count(*) AS n_reviews, CAST(avg(stars_value) AS FLOAT) AS avg_given
FROM reviews
WHERE business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Stanford'))
GROUP BY user_id
"""
)

PLACE_RATING_SUMMARY_SQL = _q(
    """
, places AS (SELECT * FROM (VALUES ('Palo Alto'), ('Stanford'), ('East Palo Alto')) AS t(place)),
pairs AS (
  SELECT DISTINCT p.place, b.business_id
  FROM places AS p JOIN business AS b ON contains(b.full_address, p.place)
)
SELECT p.place,
       (SELECT count(*) FROM pairs AS x WHERE x.place = p.place) AS n_businesses,
       (SELECT count(*) FROM reviews AS r JOIN pairs AS x ON x.business_id = r.business_id
          WHERE x.place = p.place) AS n_reviews,
       (SELECT CAST(avg(r.stars_value) AS FLOAT) FROM reviews AS r
          JOIN pairs AS x ON x.business_id = r.business_id WHERE x.place = p.place) AS avg_rating
FROM places AS p
"""
)

TOP_RATED_DETAILS_SQL = _q(
    """
, top AS (SELECT business_id, avg_rating FROM ranked WHERE pos <= 10)
SELECT t.business_id, c.full_address, c.categories, t.avg_rating
FROM top AS t JOIN chosen_business AS c USING (business_id)
"""
)

UNION_TAGGED_SQL = _q(
    """
SELECT business_id, full_address, categories, CAST(NULL AS FLOAT) AS avg_rating FROM business
UNION ALL
SELECT business_id, NULL, NULL, avg_rating FROM ranked WHERE pos <= 10
"""
)

BUSINESSES_WITH_MANY_ROWS_SQL = _q(
    """
, tagged AS (
  SELECT business_id FROM business
  UNION ALL
  SELECT business_id FROM ranked WHERE pos <= 10
)
SELECT business_id, count(*) AS n_rows FROM tagged GROUP BY business_id HAVING count(*) > 2
"""
)

DEDUPE_BUSINESSES_SQL = _q(
    "SELECT business_id, full_address, categories, n_lines, n_variants FROM chosen_business"
)

RATED_BUSINESS_DETAILS_SQL = _q(
    """
SELECT c.business_id, c.full_address, c.categories, r.avg_rating, r.n_reviews
FROM chosen_business AS c JOIN ratings AS r USING (business_id)
"""
)

CONFLICTING_BUSINESS_ROWS_SQL = _q(
    """
, variants AS (
  SELECT business_id, full_address, categories, count(*) AS n_lines, min(file) AS first_file
  FROM business GROUP BY business_id, full_address, categories
)
SELECT v.business_id, v.full_address, v.categories, v.n_lines, v.first_file,
       (v.full_address IS NOT DISTINCT FROM c.full_address
        AND v.categories IS NOT DISTINCT FROM c.categories) AS chosen
FROM variants AS v JOIN chosen_business AS c USING (business_id)
WHERE c.n_variants >= 2
"""
)

DEDUPE_REVIEWS_SQL = _q(
    """
SELECT review_id, user_id, business_id, stars, rating, file, "offset", n_lines
FROM deduped_reviews
"""
)

LATEST_AVG_RATING_SQL = _q(
    """
SELECT business_id, CAST(avg(stars_value) AS FLOAT) AS avg_rating, count(*) AS n_reviews
FROM deduped_reviews GROUP BY business_id
"""
)

REPEATED_REVIEW_IDS_SQL = _q(
    """
SELECT review_id, count(*) AS n_lines,
       count(DISTINCT (user_id, business_id, stars)) AS n_versions,
       min(file) AS first_file, max(file) AS last_file
FROM reviews GROUP BY review_id HAVING count(*) >= 2
"""
)

REVIEWS_OF_UNKNOWN_BUSINESSES_SQL = _q(
    """
SELECT file, "offset", review_id, business_id FROM reviews
WHERE business_id NOT IN (SELECT business_id FROM business)
"""
)

UNREVIEWED_BUSINESSES_SQL = _q(
    """
SELECT DISTINCT business_id FROM business
WHERE business_id NOT IN (SELECT business_id FROM reviews)
"""
)

REVIEWERS_WITHOUT_PROFILE_SQL = _q(
    """
SELECT user_id, count(*) AS n_reviews FROM reviews
WHERE user_id NOT IN (SELECT user_id FROM user_profiles)
GROUP BY user_id
"""
)

BUSINESS_CATEGORIES_SQL = _q("SELECT business_id, category FROM categories_of")

CATEGORY_RATINGS_SQL = _q(
    """
SELECT c.category, count(DISTINCT c.business_id) AS n_businesses,
       count(r.business_id) AS n_reviews,
       CAST(avg(r.stars_value) AS FLOAT) AS avg_rating
FROM categories_of AS c LEFT JOIN reviews AS r USING (business_id)
GROUP BY c.category
"""
)

TOP_RATED_PER_CATEGORY_SQL = _q(
    """
SELECT category, CAST(rank AS INTEGER) AS rank, business_id, avg_rating, n_reviews FROM (
  SELECT c.category, r.business_id, r.avg_rating, r.n_reviews,
         row_number() OVER (PARTITION BY c.category
                            ORDER BY r.avg_rating DESC, r.business_id) AS rank
  FROM categories_of AS c JOIN ratings AS r USING (business_id)
  WHERE r.n_reviews >= 5
) WHERE rank <= 3
"""
)

INGEST_FILE_REPORT_SQL = _q(
    """
, classified AS (
  SELECT 'business' AS source, file, line, reason FROM b_class
  UNION ALL
  SELECT 'review' AS source, file, line, reason FROM r_class
)
SELECT source, file, count(*) AS n_lines,
       count(*) FILTER (WHERE reason IS NULL) AS n_valid,
       count(*) FILTER (WHERE reason = 'blank') AS n_blank,
       count(*) FILTER (WHERE reason = 'header') AS n_header,
       count(*) FILTER (WHERE reason = 'too_few_fields') AS n_too_few_fields,
       count(*) FILTER (WHERE reason = 'bad_stars') AS n_bad_stars,
       CAST(sum(strlen(line) + 1) AS BIGINT) AS n_bytes
FROM classified GROUP BY source, file
"""
)

# Streaming jobs end with the same rows as their batch counterparts.
STREAMING_AVG_RATING_SQL = AVG_RATING_SQL
STREAMING_REVIEWS_IN_PLACE_SQL = REVIEWS_IN_PLACE_SQL
STREAMING_REVIEW_QUARANTINE_SQL = VALIDATE_REVIEW_LINES_SQL
STREAMING_LATEST_REVIEWS_SQL = DEDUPE_REVIEWS_SQL
STREAMING_TOP_RATED_SQL = TOP_RATED_BUSINESSES_SQL

MONTHLY_REVIEW_VOLUME_SQL = _q(
    """
SELECT CASE WHEN regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) = '' THEN NULL
            ELSE regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) END AS delivery_month,
       count(*) AS n_reviews, count(DISTINCT business_id) AS n_businesses,
       CAST(avg(stars_value) AS FLOAT) AS avg_rating
FROM reviews GROUP BY 1
"""
)

SAVED_VS_CURRENT_RATINGS_SQL = _q(
    """
, newest AS (
  SELECT business_id, avg_rating AS saved_rating FROM (
    SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY file DESC, "offset" DESC) AS pick
    FROM saved_ratings
  ) WHERE pick = 1
)
SELECT coalesce(n.business_id, r.business_id) AS business_id,
       n.saved_rating, r.avg_rating AS current_rating,
       coalesce(r.n_reviews, 0) AS n_reviews,
       CAST(r.avg_rating - n.saved_rating AS FLOAT) AS difference,
       CASE WHEN n.saved_rating IS NULL THEN 'only_current'
            WHEN r.avg_rating IS NULL THEN 'only_saved' ELSE 'both' END AS status
FROM newest AS n FULL OUTER JOIN ratings AS r ON r.business_id = n.business_id
"""
)

# Building blocks on whole tables.

SINK_KEY_VALUE_SQL = _q("SELECT user_id || chr(9) || stars AS value FROM reviews")

SINK_KEYS_SQL = _q("SELECT business_id AS value FROM business")

FILTER_CONTAINS_SQL = _q("SELECT * FROM business WHERE contains(full_address, 'Stanford')")

PROJECT_COLUMNS_SQL = _q("SELECT user_id, stars FROM reviews")

JOIN_SHUFFLE_INNER_SQL = _q(
    """
SELECT b.business_id, b.full_address, b.categories, r.avg_rating
FROM business AS b JOIN ratings AS r USING (business_id)
"""
)

JOIN_BROADCAST_SEMI_SQL = _q(
    """
SELECT business_id, review_id, user_id, stars FROM reviews
WHERE business_id IN (SELECT business_id FROM business WHERE contains(full_address, 'Stanford'))
"""
)

ONE_ROW_PER_KEY_SQL = _q("SELECT business_id, full_address, categories FROM chosen_business")

HAVING_COUNT_SQL = BUSINESSES_WITH_MANY_ROWS_SQL

SORT_DESC_SQL = _q("SELECT business_id, avg_rating FROM ratings ORDER BY avg_rating DESC, business_id")

TOP_K_SQL = _q(
    "SELECT CAST(pos AS INTEGER) AS rank, business_id, avg_rating FROM ranked WHERE pos <= 10"
)

SPLIT_DELIMITED_SQL = _q("SELECT file, \"offset\", len(f) AS n_fields, f AS fields FROM b_split")

SPLIT_WHITESPACE_SQL = _q("SELECT file, \"offset\", len(f) AS n_fields, f AS fields FROM t_split")

CAST_RATING_SQL = _q("SELECT file, \"offset\", stars, rating FROM reviews")

FORMAT_RATING_SQL = _q(
    "SELECT business_id, CAST(avg_rating AS VARCHAR) AS rating_text FROM ratings"
)

CONCAT_DETAILS_SQL = _q(
    """
SELECT c.business_id,
       concat_ws(' ', coalesce(c.full_address, ''), coalesce(c.categories, ''),
                 CAST(r.avg_rating AS VARCHAR)) AS details
FROM chosen_business AS c JOIN ratings AS r USING (business_id)
"""
)

BUSINESS_RATING_TREND_SQL = _q(
    """
SELECT business_id,
       CASE WHEN regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) = '' THEN NULL
            ELSE regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) END AS delivery_month,
       count(*) AS n_reviews, CAST(avg(stars_value) AS FLOAT) AS avg_rating
FROM reviews GROUP BY 1, 2
"""
)

REVIEW_CORRECTIONS_SQL = _q(
    """
, ends AS (
  SELECT review_id,
         arg_min(struct_pack(stars := stars, rating := rating, file := file),
                 struct_pack(f := file, o := "offset")) AS first_line,
         arg_max(struct_pack(stars := stars, rating := rating, file := file,
                             user_id := user_id, business_id := business_id),
                 struct_pack(f := file, o := "offset")) AS latest_line,
         count(*) AS n_lines
  FROM reviews GROUP BY review_id
)
SELECT review_id, latest_line.business_id AS business_id, latest_line.user_id AS user_id,
       first_line.stars AS first_stars, first_line.file AS first_file,
       latest_line.stars AS latest_stars, latest_line.file AS latest_file, n_lines,
       CAST(latest_line.rating - first_line.rating AS FLOAT) AS rating_change
FROM ends WHERE first_line.rating <> latest_line.rating
"""
)

PLACE_TOP_REVIEWERS_SQL = _q(
    """
, places AS (SELECT * FROM (VALUES ('Palo Alto'), ('Stanford'), ('East Palo Alto')) AS t(place)),
pairs AS (
  SELECT DISTINCT p.place, b.business_id
  FROM places AS p JOIN business AS b ON contains(b.full_address, p.place)
),
counts AS (
  SELECT x.place, r.user_id, count(*) AS n_reviews
  FROM reviews AS r JOIN pairs AS x USING (business_id)
  GROUP BY x.place, r.user_id
),
place_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY place ORDER BY n_reviews DESC, user_id) AS rank
  FROM counts
)
SELECT q.place, CAST(q.rank AS INTEGER) AS rank, q.user_id, u.name, q.n_reviews
FROM place_ranked AS q LEFT JOIN user_profiles AS u USING (user_id)
WHERE q.rank <= 3
"""
)

DELIVERY_REDELIVERY_REPORT_SQL = _q(
    """
, firsts AS (
  SELECT review_id, file AS f_file, "offset" AS f_offset, user_id AS f_user,
         business_id AS f_business, stars AS f_stars
  FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY file, "offset") AS pick
    FROM reviews
  ) WHERE pick = 1
),
kinds AS (
  SELECT r.file,
         CASE WHEN r.file = f.f_file AND r."offset" = f.f_offset THEN 'new'
              WHEN r.user_id = f.f_user AND r.business_id = f.f_business AND r.stars = f.f_stars
                THEN 'repeat'
              ELSE 'correction' END AS kind
  FROM reviews AS r JOIN firsts AS f USING (review_id)
)
SELECT file, count(*) AS n_valid,
       count(*) FILTER (WHERE kind = 'new') AS n_new,
       count(*) FILTER (WHERE kind = 'repeat') AS n_repeats,
       count(*) FILTER (WHERE kind = 'correction') AS n_corrections
FROM kinds GROUP BY file
"""
)

STREAMING_PLACE_RATING_SUMMARY_SQL = PLACE_RATING_SUMMARY_SQL

PROFILE_ISSUES_SQL = _q(
    f"""
, trimmed AS (
  SELECT user_id, name, url,
         regexp_replace(url, '^{_WS}+|{_WS}+$', '', 'g') AS url_t
  FROM user_profiles
),
parts AS (
  SELECT *, regexp_extract(url_t, '(?i)^(https?://www\\.example\\.com/)', 1) AS site
  FROM trimmed
),
flags AS (
  SELECT user_id, name, url,
         name IS NULL AS name_missing,
         coalesce(regexp_replace(name, '^{_WS}+|{_WS}+$', '', 'g') <> name, false) AS name_padded,
         url IS NULL AS url_missing,
         coalesce(NOT (site <> '' AND substr(url_t, length(site) + 1)
                       = 'user_details?userid=' || user_id), false) AS url_wrong,
         coalesce(site <> '' AND substr(url_t, length(site) + 1) = 'user_details?userid=' || user_id
                  AND url <> 'https://www.example.com/user_details?userid=' || user_id,
                  false) AS url_not_canonical
  FROM parts
)
SELECT * FROM flags
WHERE name_missing OR name_padded OR url_missing OR url_wrong OR url_not_canonical
"""
)

CATEGORY_RATING_TREND_SQL = _q(
    """
, dated AS (
  SELECT business_id, stars_value,
         CASE WHEN regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) = '' THEN NULL
              ELSE regexp_extract(file, '([0-9]{4}-[0-9]{2})-[0-9]{2}', 1) END AS delivery_month
  FROM reviews
)
SELECT c.category, d.delivery_month, count(*) AS n_reviews,
       CAST(avg(d.stars_value) AS FLOAT) AS avg_rating
FROM categories_of AS c JOIN dated AS d USING (business_id)
GROUP BY c.category, d.delivery_month
"""
)

VALIDATE_RATING_LINES_SQL = _q(
    'SELECT file, "offset", line, reason FROM t_class WHERE reason IS NOT NULL'
)

# The lines of the raw user files, split and classified.
_USER_LINES = f"""
, u_split AS (
  SELECT file, "offset", line,
         string_split(regexp_replace(line, '\\^+$', ''), '^') AS f
  FROM user_lines
),
u_class AS (
  SELECT *, CASE
      WHEN line IS NULL OR regexp_full_match(line, '{_WS}*') THEN 'blank'
      WHEN line = 'user_id^name^url' THEN 'header'
      WHEN len(f) < 2 THEN 'too_few_fields'
    END AS reason
  FROM u_split
)
"""

VALIDATE_USER_LINES_SQL = _q(
    _USER_LINES + 'SELECT file, "offset", line, reason FROM u_class WHERE reason IS NOT NULL'
)

LATEST_USER_PROFILES_SQL = _q(
    _USER_LINES
    + """
SELECT f[1] AS user_id, f[2] AS name, f[3] AS url, file, "offset",
       count(*) OVER (PARTITION BY f[1]) AS n_lines
FROM u_class WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY f[1] ORDER BY file DESC, "offset" DESC) = 1
"""
)

REVIEWER_RATING_BIAS_SQL = _q(
    """
, with_mean AS (
  SELECT user_id, stars_value, avg(stars_value) OVER (PARTITION BY business_id) AS business_mean
  FROM reviews
)
SELECT user_id, count(*) AS n_reviews, round(avg(stars_value - business_mean), 9) AS bias
FROM with_mean GROUP BY user_id HAVING count(*) >= 5
"""
)

REVIEWS_WITH_DETAILS_SQL = _q(
    """
SELECT r.review_id, r.user_id, u.name, r.business_id, b.full_address, b.categories, r.rating
FROM deduped_reviews AS r
LEFT JOIN chosen_business AS b USING (business_id)
LEFT JOIN user_profiles AS u ON u.user_id = r.user_id
"""
)

_NUMBERED_LISTINGS = """
, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY file, "offset") AS pos
  FROM business
),
numbered AS (
  SELECT a.*, CAST(sum(CASE WHEN b.pos IS NOT NULL
                             AND a.full_address IS NOT DISTINCT FROM b.full_address
                             AND a.categories IS NOT DISTINCT FROM b.categories
                            THEN 0 ELSE 1 END)
                   OVER (PARTITION BY a.business_id ORDER BY a.pos) AS INTEGER) AS version
  FROM ordered AS a LEFT JOIN ordered AS b ON b.business_id = a.business_id AND b.pos = a.pos - 1
)
"""

BUSINESS_HISTORY_SQL = _q(
    _NUMBERED_LISTINGS
    + """
, versions AS (
  SELECT business_id, version, any_value(full_address) AS full_address,
         any_value(categories) AS categories, count(*) AS n_lines, min(file) AS from_file
  FROM numbered GROUP BY business_id, version
)
SELECT business_id, version, full_address, categories, n_lines, from_file,
       lead(from_file) OVER (PARTITION BY business_id ORDER BY version) AS until_file
FROM versions
"""
)

_DATE = "nullif(regexp_extract({}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}'), '')"

_DATED_REVIEWS = f"""
, dated AS (
  SELECT review_id, arg_max(user_id, (file, "offset")) AS user_id,
         arg_max(business_id, (file, "offset")) AS business_id,
         arg_max(rating, (file, "offset")) AS rating,
         {_DATE.format("min(file)")} AS delivered
  FROM reviews GROUP BY review_id
)
"""

REVIEWS_WITH_LISTING_THEN_SQL = _q(
    _NUMBERED_LISTINGS
    + _DATED_REVIEWS
    + f"""
, candidates AS (
  SELECT d.*, n.version, n.full_address, n.categories,
         row_number() OVER (PARTITION BY d.review_id ORDER BY n.pos DESC) AS newest
  FROM dated AS d
  LEFT JOIN numbered AS n
    ON n.business_id = d.business_id AND {_DATE.format("n.file")} <= d.delivered
)
SELECT review_id, user_id, business_id, rating, delivered, version, full_address, categories
FROM candidates WHERE newest = 1
"""
)

RATING_SHIFTS_SQL = _q(
    _DATED_REVIEWS
    + """
, counted AS (SELECT * FROM dated WHERE rating BETWEEN 1 AND 5),
splits AS (
  SELECT s.business_id, s.delivered AS shifted_on,
         count(*) FILTER (r.delivered < s.delivered) AS n_before,
         count(*) FILTER (r.delivered >= s.delivered) AS n_after,
         avg(r.rating::DOUBLE) FILTER (r.delivered < s.delivered) AS mean_before,
         avg(r.rating::DOUBLE) FILTER (r.delivered >= s.delivered) AS mean_after
  FROM (SELECT DISTINCT business_id, delivered FROM counted) AS s JOIN counted AS r USING (business_id)
  GROUP BY ALL
),
gains AS (
  SELECT *, round(n_before * n_after / (n_before + n_after) * (mean_after - mean_before) ^ 2, 6) AS gain
  FROM splits WHERE n_before >= 10 AND n_after >= 10
)
SELECT * FROM gains
QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY gain DESC, shifted_on) = 1
"""
)
