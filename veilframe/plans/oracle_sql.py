"""Reference SQL (DuckDB dialect) stating what some queries return.

Each constant is a query over views named after the Parquet tables.  The
tests run it in DuckDB and compare its rows with the Spark query's rows.
The keyed hash ``h(tag)`` over ``seed|tag|key`` reads, in DuckDB,
``('0x' || substr(sha256(seed || '|' || tag || '|' || key), 1, 15))::BIGINT``.
"""

# Salary text cleaned for parsing: lower-cased, currency and spaces removed.
_CLEAN = (
    "regexp_replace(regexp_replace(lower(salary), 'eur|usd|chf|€|\\$', '', 'g'), "
    "'[\\s\\x{1c}-\\x{1f}\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}''\\x{2019}]', '', 'g')"
)
_PAT = "'^([0-9]{1,3}(?:[.,][0-9]{3})+|[0-9]+)(?:[.,]([0-9]{1,2}))?(k?)$'"

PARSE_SALARY_SQL = f"""
WITH c AS (SELECT id, salary, {_CLEAN} AS s FROM users_raw),
m AS (
  SELECT id, salary, regexp_matches(s, {_PAT}) AS ok,
         TRY_CAST(regexp_replace(regexp_extract(s, {_PAT}, 1), '[.,]', '', 'g') || '.' ||
                  coalesce(nullif(regexp_extract(s, {_PAT}, 2), ''), '0') AS DECIMAL(38,2)) AS v,
         regexp_extract(s, {_PAT}, 3) = 'k' AS kilo
  FROM c)
SELECT id, salary,
       CASE WHEN ok AND v IS NOT NULL AND abs(CASE WHEN kilo THEN v * 1000 ELSE v END) < 1e16
            THEN CAST(CASE WHEN kilo THEN v * 1000 ELSE v END AS DECIMAL(18,2)) END AS amount
FROM m
"""

_BAND = """CASE WHEN amount IS NULL THEN NULL WHEN amount < 50000 THEN '< 50k'
  WHEN amount < 100000 THEN '50k - 100k' WHEN amount < 150000 THEN '100k - 150k' ELSE '150k+' END"""

STREAM_BAND_COUNTS_HOURLY_SQL = f"""
WITH users_raw AS (SELECT DISTINCT change_id AS id, salary, changed_at FROM user_changes WHERE op IN ('I', 'U')),
p AS ({PARSE_SALARY_SQL})
SELECT date_trunc('hour', u.changed_at) AS window_start,
       date_trunc('hour', u.changed_at) + INTERVAL 1 HOUR AS window_end,
       {_BAND} AS salary_status, count(*) AS changes
FROM users_raw u JOIN p USING (id)
GROUP BY ALL
"""

SALARY_BANDS_SQL = f"SELECT id, {_BAND} AS salary_status FROM ({PARSE_SALARY_SQL}) p"

SALARY_BAND_COUNTS_SQL = f"""
SELECT upper(regexp_replace(u.country, '^\\s+|\\s+$', '', 'g')) AS country, {_BAND} AS salary_status,
       count(*) AS users
FROM users_raw u JOIN ({PARSE_SALARY_SQL}) p USING (id)
GROUP BY ALL
"""

SALARY_PARSE_FAILURES_SQL = f"""
SELECT salary, count(*) AS users, min(id) AS min_id
FROM ({PARSE_SALARY_SQL}) p WHERE salary IS NOT NULL AND amount IS NULL GROUP BY salary
"""

DEDUPE_CHANGES_SQL = "SELECT DISTINCT * FROM user_changes"

LATE_CHANGES_SQL = """
SELECT DISTINCT change_id, user_id, op, changed_at, ingested_at,
       date_diff('microsecond', changed_at, ingested_at) / 1e6 AS lag_seconds
FROM user_changes WHERE date_diff('microsecond', changed_at, ingested_at) > 3600000000
"""

CHANGES_PER_USER_TOP_SQL = """
SELECT CAST(row_number() OVER (ORDER BY changes DESC, user_id) AS INTEGER) AS rank, user_id, changes
FROM (SELECT user_id, count(DISTINCT change_id) AS changes FROM user_changes GROUP BY user_id)
ORDER BY changes DESC, user_id LIMIT 10
"""

CHANGES_PER_DAY_SQL = """
SELECT CAST(changed_at AS DATE) AS day, op, count(*) AS changes,
       count(*) FILTER (WHERE date_diff('microsecond', changed_at, ingested_at) > 3600000000) AS late,
       count(DISTINCT user_id) AS users
FROM (SELECT DISTINCT change_id, user_id, op, changed_at, ingested_at FROM user_changes)
GROUP BY ALL
"""

CURRENT_USERS_FROM_CHANGES_SQL = """
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, change_id DESC) AS rn
                 FROM user_changes) WHERE rn = 1)
SELECT coalesce(u.id, c.user_id) AS id,
       CASE WHEN c.op IS NULL THEN u.full_name ELSE c.full_name END AS full_name,
       CASE WHEN c.op IS NULL THEN u.email ELSE c.email END AS email,
       CASE WHEN c.op IS NULL THEN u.salary ELSE c.salary END AS salary,
       CASE WHEN c.op IS NULL THEN u.street_address ELSE c.street_address END AS street_address,
       CASE WHEN c.op IS NULL THEN u.iban ELSE c.iban END AS iban,
       CASE WHEN c.op IS NULL THEN u.country ELSE c.country END AS country,
       u.created_at, c.changed_at AS updated_at
FROM users_raw u FULL OUTER JOIN latest c ON u.id = c.user_id
WHERE c.op IS NULL OR c.op <> 'D'
"""

EMAIL_DOMAIN_PROFILE_SQL = """
SELECT CASE WHEN contains(e, '@') THEN split_part(e, '@', -1) END AS domain,
       count(*) AS users, count(DISTINCT e) AS distinct_emails
FROM (SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS e FROM users_raw WHERE email IS NOT NULL)
GROUP BY ALL
"""

COUNT_ROWS_SQL = """
SELECT 'users_raw' AS table_name, count(*) AS rows FROM users_raw
UNION ALL SELECT 'user_changes', count(*) FROM user_changes
UNION ALL SELECT 'user_files', count(*) FROM user_files
UNION ALL SELECT 'workbook_files', count(*) FROM workbook_files
UNION ALL SELECT 'mask_rules', count(*) FROM mask_rules
UNION ALL SELECT 'fake_vocab', count(*) FROM fake_vocab
"""

VALIDATE_MASK_RULES_SQL = """
WITH r AS (SELECT *, count(*) OVER (PARTITION BY dataset, target) AS same_target FROM mask_rules WHERE enabled),
cols(dataset, column_name) AS (VALUES
  ('users_raw','full_name'),('users_raw','email'),('users_raw','salary'),('users_raw','street_address'),('users_raw','iban'),('users_raw','country'),
  ('user_changes','full_name'),('user_changes','email'),('user_changes','salary'),('user_changes','street_address'),('user_changes','iban'),('user_changes','country'),
  ('user_files','id'),('user_files','full_name'),('user_files','email'),('user_files','salary'),
  ('workbook_files','id'),('workbook_files','full_name'),('workbook_files','email'),('workbook_files','salary'),
  ('partner_export','id'),('partner_export','full_name'),('partner_export','email'),('partner_export','salary'))
SELECT rule_id, dataset, 'unknown_dataset' AS problem FROM r WHERE dataset NOT IN (SELECT dataset FROM cols)
UNION ALL SELECT rule_id, dataset, 'unknown_method' FROM r
  WHERE method NOT IN ('fake_name','fake_email','salary_bucket','fake_address','fake_iban')
UNION ALL SELECT rule_id, dataset, 'missing_source' FROM r
  WHERE dataset IN (SELECT dataset FROM cols)
    AND NOT EXISTS (SELECT 1 FROM cols c WHERE c.dataset = r.dataset AND c.column_name = r.source)
UNION ALL SELECT rule_id, dataset, 'repeated_target' FROM r WHERE same_target > 1
"""

# Seed of the users_raw rules, and h(tag) for the user id.
_SEED = "(SELECT min(seed) FROM mask_rules WHERE enabled AND dataset = 'users_raw')"


def _h(tag: str, key: str = "id", seed: str = _SEED) -> str:
    return f"('0x' || substr(sha256({seed} || '|{tag}|' || CAST({key} AS VARCHAR)), 1, 15))::BIGINT"


PSEUDONYM_KEYS_SQL = f"SELECT id, {_h('pid')} AS pseudo_id FROM users_raw"

MASK_IBANS_SQL = f"""
SELECT id, CASE WHEN iban IS NULL THEN NULL ELSE
  'DE' || lpad(CAST(98 - (CAST(lpad(CAST(a AS VARCHAR), 18, '0') || '131400' AS HUGEINT) % 97) AS VARCHAR), 2, '0')
       || lpad(CAST(a AS VARCHAR), 18, '0') END AS iban
FROM (SELECT id, iban, {_h('iban')} % 1000000000000000000 AS a FROM users_raw)
"""

# ASCII folding of vocabulary words (German and US letters): the few
# letters without a decomposition first, then accents, then any rest.
_FOLD = (
    "regexp_replace(strip_accents(replace(replace(replace(replace(replace(replace(value, "
    "'ß', 'ss'), 'ẞ', 'SS'), 'æ', 'ae'), 'Æ', 'AE'), 'œ', 'oe'), 'Œ', 'OE')), '[^\\x00-\\x7F]', '', 'g')"
)


def _pick(alias: str, kind: str, tag: str, key: str, seed: str, locale: str = "'de_DE'", ascii: bool = True) -> str:
    value = _FOLD.replace("value", f"{alias}.value") if ascii else f"{alias}.value"
    return (
        f"(SELECT {value} FROM fake_vocab {alias} WHERE {alias}.locale = {locale} AND {alias}.kind = '{kind}' "
        f"AND {alias}.pos = {_h(tag, key, seed)} % (SELECT count(*) FROM fake_vocab z WHERE z.locale = {locale} "
        f"AND z.kind = '{kind}') + 1)"
    )


MASK_TAGS = {"shape": "shape", "first": "first", "last": "last", "last2": "last2", "title": "title", "degree": "degree"}
GENERATE_TAGS = {k: "gen_" + v for k, v in MASK_TAGS.items()}


def fake_name_sql(key: str, seed: str = _SEED, ascii: bool = True, locale: str = "'de_DE'", tags=MASK_TAGS) -> str:
    f = _pick("vf", "first_name", tags["first"], key, seed, locale, ascii)
    last = _pick("vl", "last_name", tags["last"], key, seed, locale, ascii)
    last2 = _pick("vm", "last_name", tags["last2"], key, seed, locale, ascii)
    t = _pick("vt", "title", tags["title"], key, seed, locale, ascii)
    d = _pick("vd", "degree", tags["degree"], key, seed, locale, ascii)
    shape = f"({_h(tags['shape'], key, seed)} % 8)"
    return (
        f"CASE WHEN {shape} <= 3 THEN {f} || ' ' || {last} "
        f"WHEN {shape} = 4 THEN {f} || ' ' || {last} || '-' || {last2} "
        f"WHEN {shape} = 5 THEN {t} || ' ' || {f} || ' ' || {last} "
        f"WHEN {shape} = 6 THEN {f} || ' ' || {last} || ' ' || {d} "
        f"ELSE {t} || ' ' || {f} || ' ' || {last} || ' ' || {d} END"
    )


def fake_address_sql(key: str, seed: str = _SEED, ascii: bool = True, locale: str = "'de_DE'") -> str:
    street = _pick("vs", "street", "street", key, seed, locale, ascii)
    city = _pick("vc", "city", "city", key, seed, locale, ascii)
    house = f"CAST(1 + {_h('house', key, seed)} % 200 AS VARCHAR)"
    post = f"lpad(CAST({_h('postcode', key, seed)} % 100000 AS VARCHAR), 5, '0')"
    if locale == "'en_US'":
        region = _pick("vr", "region", "region", key, seed, locale, ascii)
        return f"{house} || ' ' || {street} || ', ' || {city} || ', ' || {region} || ' ' || {post}"
    return f"{street} || ' ' || {house} || ', ' || {post} || ' ' || {city}"


def _email(name_sql: str) -> str:
    return f"replace(lower({name_sql}), ' ', '.') || '@example.com'"


MASK_NAMES_SQL = f"SELECT id, CASE WHEN full_name IS NULL THEN NULL ELSE {fake_name_sql('id')} END AS full_name FROM users_raw"

MASK_EMAILS_SQL = f"SELECT id, CASE WHEN email IS NULL THEN NULL ELSE {_email(fake_name_sql('id'))} END AS email FROM users_raw"

MASK_CUSTOMER_VIEW_SQL = f"""
WITH v AS (
  SELECT c_custkey AS id,
         CASE c_custkey % 4 WHEN 0 THEN k || '.000 €' WHEN 1 THEN k || '000' WHEN 2 THEN k || 'k'
              ELSE k || '000 USD' END AS salary
  FROM (SELECT *, CAST(30 + (c_custkey * 37) % 171 AS VARCHAR) AS k FROM customer)),
n AS (SELECT id, salary, {fake_name_sql('id', "'42'")} AS full_name FROM v),
users_raw AS (SELECT id, salary FROM n)
SELECT n.id, n.full_name, {_email('n.full_name')} AS email, {_BAND} AS salary_status
FROM n JOIN ({PARSE_SALARY_SQL.replace('SELECT id, salary, ' + _CLEAN, 'SELECT id, salary, ' + _CLEAN)}) p USING (id)
"""

MASK_EVENT_USERS_SQL = f"""
SELECT event_id, ts, user_id, event_type, {fake_name_sql('user_id', "'42'")} AS user_name FROM events
"""

FAKE_NAME_COLLISIONS_SQL = f"""
SELECT full_name, count(DISTINCT id) AS ids, min(id) AS min_id FROM ({MASK_NAMES_SQL})
WHERE full_name IS NOT NULL GROUP BY full_name HAVING count(DISTINCT id) > 1
"""


def _iban_sql(key: str, seed: str = _SEED) -> str:
    a = f"({_h('iban', key, seed)} % 1000000000000000000)"
    digits = f"lpad(CAST({a} AS VARCHAR), 18, '0')"
    return f"'DE' || lpad(CAST(98 - (CAST({digits} || '131400' AS HUGEINT) % 97) AS VARCHAR), 2, '0') || {digits}"


MASK_ADDRESSES_SQL = f"""
SELECT id, CASE WHEN street_address IS NULL THEN NULL ELSE {fake_address_sql('id')} END AS street_address FROM users_raw
"""

_COUNTRY_US = "upper(regexp_replace(country, '^\\s+|\\s+$', '', 'g')) = 'US'"

MASK_NAMES_BY_COUNTRY_SQL = f"""
SELECT id, CASE WHEN {_COUNTRY_US} THEN 'en_US' ELSE 'de_DE' END AS locale,
       CASE WHEN full_name IS NULL THEN NULL WHEN {_COUNTRY_US} THEN {fake_name_sql('id', locale="'en_US'")}
            ELSE {fake_name_sql('id')} END AS full_name
FROM users_raw
"""

_PRICE_BAND = _BAND.replace("amount", "o_totalprice")

PSEUDONYMIZE_ORDER_CUSTOMERS_SQL = f"""
SELECT o_orderkey, o_custkey, {fake_name_sql('o_custkey', "'42'")} AS customer_name, o_totalprice,
       {_PRICE_BAND} AS price_band
FROM orders
"""

DUPLICATE_EMAILS_SQL = """
SELECT email_norm, count(*) AS users, min(id) AS min_id, max(id) AS max_id
FROM (SELECT id, nfc_normalize(lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g'))) AS email_norm FROM users_raw)
WHERE email_norm IS NOT NULL AND email_norm <> ''
GROUP BY email_norm HAVING count(*) > 1
"""

GENERATE_SYNTHETIC_USERS_SQL = f"""
WITH g AS (SELECT range AS id FROM range(1, (SELECT count(*) FROM users_raw) + 1)),
n AS (SELECT id, {fake_name_sql('id', ascii=False, tags=GENERATE_TAGS)} AS full_name FROM g)
SELECT id, full_name, replace(lower(full_name), ' ', '.') || '@example.com' AS email,
       CAST(30 + {_h('gen_salary')} % 171 AS VARCHAR) || 'k' AS salary
FROM n
"""

MASK_KEEP_SOURCE_SQL = f"""
WITH p AS ({PARSE_SALARY_SQL})
SELECT u.id,
       CASE WHEN u.full_name IS NULL THEN NULL ELSE {fake_name_sql('u.id')} END AS full_name,
       CASE WHEN u.email IS NULL THEN NULL ELSE {_email(fake_name_sql('u.id'))} END AS email,
       u.salary,
       CASE WHEN u.street_address IS NULL THEN NULL ELSE {fake_address_sql('u.id')} END AS street_address,
       CASE WHEN u.iban IS NULL THEN NULL ELSE {_iban_sql('u.id')} END AS iban,
       u.country, u.created_at, {_BAND.replace("amount", "p.amount")} AS salary_status
FROM users_raw u JOIN p ON p.id = u.id
"""

SAMPLE_MASKED_USERS_SQL = f"""
SELECT id, full_name, email, salary_status, street_address, iban, country, created_at
FROM ({MASK_KEEP_SOURCE_SQL}) m
WHERE {_h('sample')} % 10000 < 100
"""

MASKED_LEAK_CHECK_SQL = f"""
WITH m AS ({MASK_KEEP_SOURCE_SQL})
SELECT u.id, c.column_name
FROM users_raw u JOIN m ON m.id = u.id,
     (VALUES ('full_name'), ('email'), ('street_address'), ('iban')) c(column_name)
WHERE CASE c.column_name WHEN 'full_name' THEN u.full_name = m.full_name WHEN 'email' THEN u.email = m.email
        WHEN 'street_address' THEN u.street_address = m.street_address ELSE u.iban = m.iban END
"""
