"""DuckDB SQL equivalents of the legacy customer jobs."""

from tillworks.plans.views_sql import strip_whitespace

IS_BLANK = "coalesce(name, email, signup_dt, city, segment) IS NULL"
IS_TEST = "concat(name, ' ', email) ILIKE '%test%'"

_SIGNUP_DATE = r"""CAST(CASE
    WHEN signup_dt LIKE '%0000%' THEN NULL
    WHEN signup_dt ~ '^\d{4}-\d\d?-\d\d?$' THEN try_strptime(signup_dt, '%Y-%m-%d')
    WHEN signup_dt ~ '^[A-Za-z]+ \d\d?, \d{4}$' THEN try_strptime(signup_dt, '%B %d, %Y')
    WHEN signup_dt ~ '^\d\d?/\d\d?/\d{4}$' THEN try_strptime(signup_dt, '%m/%d/%Y')
    WHEN signup_dt ~ '^\d\d?-[A-Za-z]{3}-\d{4}$' THEN try_strptime(signup_dt, '%d-%b-%Y')
END AS DATE) AS signup_date"""

_IDENTITY_COLUMNS = rf"""
array_to_string(list_transform(regexp_extract_all({strip_whitespace("name")}, '\p{{L}}+|\P{{L}}+'),
                               lambda run: upper(run[1]) || lower(run[2:])), '') AS name_clean,
lower({strip_whitespace("email")}) AS email_clean"""

_QUALIFY_LATEST_PER_EMAIL = """QUALIFY email_clean IS NULL OR row_number() OVER (
    PARTITION BY email_clean ORDER BY signup_date DESC, name, email, signup_dt, city, segment) = 1"""

NORMALIZE_HEADERS = """
SELECT customer_name AS name, email_addr AS email, signup_dt, home_city AS city, marketing_segment AS segment
FROM legacy_customers"""

PARSE_MIXED_DATES = f"SELECT *, {_SIGNUP_DATE} FROM ({NORMALIZE_HEADERS})"

DROP_BLANK_ROWS = f"SELECT * FROM ({NORMALIZE_HEADERS}) WHERE NOT {IS_BLANK}"

DROP_TEST_ACCOUNTS = f"SELECT * FROM ({NORMALIZE_HEADERS}) WHERE NOT {IS_TEST}"

NORMALIZE_IDENTITY = f"SELECT *, {_IDENTITY_COLUMNS} FROM ({NORMALIZE_HEADERS})"

DEDUP_LATEST_BY_EMAIL = f"SELECT *, {_IDENTITY_COLUMNS} FROM ({PARSE_MIXED_DATES}) {_QUALIFY_LATEST_PER_EMAIL}"

CLEAN_LEGACY_CUSTOMERS = f"""
SELECT *, {_IDENTITY_COLUMNS} FROM ({PARSE_MIXED_DATES}) WHERE NOT ({IS_BLANK} OR {IS_TEST}) {_QUALIFY_LATEST_PER_EMAIL}"""

UNPARSED_DATE_REPORT = f"""
SELECT signup_dt, count(*) AS row_count FROM ({PARSE_MIXED_DATES}) WHERE signup_date IS NULL GROUP BY signup_dt"""

LEGACY_NAME_DUPLICATES = f"""
SELECT name, signup_dt, city, segment, name_clean, count(*) OVER (PARTITION BY name_clean) AS group_size
FROM ({NORMALIZE_IDENTITY}) WHERE email_clean IS NULL AND name_clean IS NOT NULL AND NOT {IS_TEST}
QUALIFY group_size > 1"""

# DuckDB's levenshtein counts bytes, so the characters of each pair are first mapped to single bytes.
LEGACY_SIMILAR_NAMES = f"""
WITH names AS (
    SELECT lower({strip_whitespace("city")}) AS city, lower({strip_whitespace("name")}) AS name, count(*) AS n
    FROM ({DROP_TEST_ACCOUNTS}) GROUP BY 1, 2),
pairs AS (
    SELECT a.city, a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
           array_to_string(list_distinct(string_split(a.name || b.name, '')), '') AS alphabet,
           (SELECT string_agg(chr(CAST(range AS INT)), '') FROM range(1, 128)) AS bytes
    FROM names a JOIN names b ON a.city = b.city AND a.name < b.name AND abs(length(a.name) - length(b.name)) <= 2)
SELECT city, name_a, name_b,
       CAST(levenshtein(translate(name_a, alphabet, bytes), translate(name_b, alphabet, bytes)) AS INT) AS distance,
       rows_a, rows_b
FROM pairs WHERE distance <= 2"""

LEGACY_CUSTOMER_MATCH = f"""
SELECT email_clean, l.signup_date AS legacy_signup_date, segment, count(c.customer_id) AS accounts,
       CASE count(c.customer_id) WHEN 0 THEN 'new' WHEN 1 THEN 'matched' ELSE 'ambiguous' END AS match_status,
       min(c.customer_id) AS customer_id, least(l.signup_date, min(c.signup_date)) AS first_seen
FROM ({CLEAN_LEGACY_CUSTOMERS}) l LEFT JOIN customers c ON lower({strip_whitespace("c.email")}) = email_clean
WHERE email_clean IS NOT NULL GROUP BY email_clean, l.signup_date, segment"""
