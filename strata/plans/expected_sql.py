"""Expected SQL (DuckDB dialect) stating what each job returns.

The landed tables are registered as views under their own names (raw_vendas,
raw_clientes, landed_files, contract_fields). Each constant below is a complete
query whose result must equal the job's, as a multiset of rows. They restate
the rules independently of the Spark code, with the shipped contracts written
out: sales (id, cliente_id, produto_id INTEGER; data_venda DATE; valor_total
FLOAT; quantidade INTEGER; metodo_pagto STRING; id, cliente_id, data_venda
REQUIRED) and customers (id INTEGER, data_cadastro DATE, both REQUIRED; the
other six STRING).
"""

from __future__ import annotations


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _int(x: str) -> str:
    s = _strip(x)
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+(\.[0-9]*)?') "
        rf"THEN TRY_CAST(regexp_extract({s}, '^([+-]?[0-9]+)', 1) AS INTEGER) END"
    )


def _float(x: str) -> str:
    s = _strip(x)
    return (
        rf"CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
        rf"OR regexp_full_match(lower({s}), '[+-]?(nan|inf|infinity)') THEN TRY_CAST({s} AS REAL) END"
    )


def _date(x: str) -> str:
    s = _strip(x)
    y = rf"CAST(regexp_extract({s}, '^([0-9]{{4}})', 1) AS INTEGER)"
    m = rf"COALESCE(TRY_CAST(NULLIF(regexp_extract({s}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1), '') AS INTEGER), 1)"
    d = rf"COALESCE(TRY_CAST(NULLIF(regexp_extract({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1), '') AS INTEGER), 1)"
    return (
        rf"CASE WHEN regexp_full_match({s}, '[0-9]{{4}}(-[0-9]{{1,2}}(-[0-9]{{1,2}}([ T][0-9]{{1,2}}:[0-9]{{1,2}}(:[0-9]{{1,2}}([.][0-9]+)?)?)?)?)?') "
        rf"THEN TRY(make_date({y}, {m}, {d})) END"
    )


def _base(x: str) -> str:
    return f"regexp_extract({x}, '([^/]*)$', 1)"


# A landed object is read when it lies directly in raw/<entity>/, ends in '.csv'
# and its name does not start with '_' or '.'.
_READ = (
    "NOT contains(regexp_extract(source_file, '(?:^|/)raw/[^/]+/(.*)$', 1), '/') "
    "AND NOT regexp_matches(regexp_extract(source_file, '([^/]*)$', 1), '^[_.]') "
    "AND ends_with(source_file, '.csv')"
)

_SALES_TYPED = f"""
bronze_v AS (SELECT * FROM raw_vendas WHERE {_READ}),
typed_v AS (
  SELECT {_int('id')} AS id, {_int('cliente_id')} AS cliente_id, {_int('produto_id')} AS produto_id,
         {_date('data_venda')} AS data_venda, {_float('valor_total')} AS valor_total,
         {_int('quantidade')} AS quantidade, metodo_pagto, source_file, landed_at
  FROM bronze_v),
silver_v AS (
  SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, trim(metodo_pagto, ' ') AS metodo_pagto,
         source_file, landed_at
  FROM typed_v WHERE id IS NOT NULL AND cliente_id IS NOT NULL AND data_venda IS NOT NULL)"""

_SALES_ORDER = (
    "landed_at DESC, source_file DESC, cliente_id DESC NULLS LAST, produto_id DESC NULLS LAST, "
    "data_venda DESC NULLS LAST, valor_total DESC NULLS LAST, quantidade DESC NULLS LAST, metodo_pagto DESC NULLS LAST"
)

_CURRENT_SALES = _SALES_TYPED + f""",
current_v AS (
  SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto, landed_at,
         {_base('source_file')} AS source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SALES_ORDER}) AS rn FROM silver_v)
  WHERE rn = 1),
valid_v AS (SELECT *, CASE WHEN valor_total IS NOT NULL AND NOT isnan(valor_total) THEN CAST(valor_total AS DOUBLE) END AS amt
            FROM current_v)"""

_CUSTOMER_COLS = ["nome", "email", "telefone", "cidade", "estado", "status"]

_CUSTOMERS = f"""
bronze_c AS (SELECT * FROM raw_clientes WHERE {_READ}),
silver_c AS (
  SELECT * FROM (
    SELECT {_int('id')} AS id, trim(nome, ' ') AS nome, trim(email, ' ') AS email, trim(telefone, ' ') AS telefone,
           trim(cidade, ' ') AS cidade, trim(estado, ' ') AS estado, {_date('data_cadastro')} AS data_cadastro,
           trim(status, ' ') AS status, source_file, landed_at
    FROM bronze_c)
  WHERE id IS NOT NULL AND data_cadastro IS NOT NULL),
current_c AS (
  SELECT id, nome, email, telefone, cidade, estado, data_cadastro, status,
         landed_at AS updated_at, first_seen_at
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY landed_at DESC, source_file DESC,
               nome DESC NULLS LAST, email DESC NULLS LAST, telefone DESC NULLS LAST, cidade DESC NULLS LAST,
               estado DESC NULLS LAST, data_cadastro DESC NULLS LAST, status DESC NULLS LAST) AS rn,
               min(landed_at) OVER (PARTITION BY id) AS first_seen_at
        FROM silver_c)
  WHERE rn = 1)"""


def _proper(x: str) -> str:
    collapsed = rf"regexp_replace({_strip(f'nfc_normalize({x})')}, '\s+', ' ', 'g')"
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({collapsed}, ' '), "
        f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ') END"
    )


def _phone_digits(x: str) -> str:
    d = f"regexp_replace({x}, '[^0-9]', '', 'g')"
    d2 = f"(CASE WHEN length({d}) IN (12, 13) AND starts_with({d}, '55') THEN substr({d}, 3) ELSE {d} END)"
    return f"(CASE WHEN starts_with({d2}, '0') THEN substr({d2}, 2) ELSE {d2} END)"


_STATES = (
    "'AC','AL','AP','AM','BA','CE','DF','ES','GO','MA','MT','MS','MG','PA',"
    "'PB','PR','PE','PI','RJ','RN','RS','RO','RR','SC','SP','SE','TO'"
)


def _state(x: str) -> str:
    return f"CASE WHEN upper({_strip(x)}) IN ({_STATES}) THEN upper({_strip(x)}) END"


def _phone_std(x: str) -> str:
    return f"CASE WHEN {x} IS NOT NULL AND length({_phone_digits(x)}) IN (10, 11) THEN {_phone_digits(x)} END"


_STD = _CUSTOMERS + f""",
std_c AS (
  SELECT id, {_proper('nome')} AS nome_std, {_proper('cidade')} AS cidade_std, lower({_strip('email')}) AS email_std,
         {_phone_std('telefone')} AS phone_std, {_state('estado')} AS estado_std,
         CASE WHEN lower({_strip('status')}) IN ('ativo', 'inativo') THEN lower({_strip('status')}) END AS status_std
  FROM current_c)"""


def _method(x: str) -> str:
    k = f"strip_accents(lower({_strip(x)}))"
    return f"CASE WHEN {x} IS NULL OR {k} = '' THEN 'unknown' ELSE {k} END"


_REV = "COALESCE(SUM(amt), 0.0)"

SALES_LATEST_VERSION_SQL = f"WITH {_CURRENT_SALES} SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto, landed_at, source_file FROM current_v"

DAILY_REVENUE_SQL = f"""WITH {_CURRENT_SALES}
SELECT data_venda AS sale_date, count(*) AS sales, {_REV} AS revenue, COALESCE(SUM(quantidade), 0) AS units,
       count(DISTINCT cliente_id) AS customers, SUM(amt) / NULLIF(count(amt), 0) AS avg_ticket
FROM valid_v GROUP BY data_venda"""

REVENUE_BY_PAYMENT_METHOD_SQL = f"""WITH {_CURRENT_SALES},
m AS (SELECT date_trunc('month', data_venda)::DATE AS month, {_method('metodo_pagto')} AS method, count(*) AS sales,
             {_REV} AS revenue FROM valid_v GROUP BY ALL)
SELECT month, method, sales, revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY month) <> 0 THEN revenue / SUM(revenue) OVER (PARTITION BY month) END AS share
FROM m"""

PAYMENT_METHOD_PIVOT_SQL = f"""WITH {_CURRENT_SALES},
k AS (SELECT date_trunc('month', data_venda)::DATE AS month, {_method('metodo_pagto')} AS method, amt FROM valid_v)
SELECT month,
  COALESCE(SUM(amt) FILTER (WHERE method = 'pix'), 0.0) AS pix,
  COALESCE(SUM(amt) FILTER (WHERE method = 'cartao'), 0.0) AS cartao,
  COALESCE(SUM(amt) FILTER (WHERE method = 'boleto'), 0.0) AS boleto,
  COALESCE(SUM(amt) FILTER (WHERE method = 'dinheiro'), 0.0) AS dinheiro,
  COALESCE(SUM(amt) FILTER (WHERE method NOT IN ('pix', 'cartao', 'boleto', 'dinheiro')), 0.0) AS other,
  COALESCE(SUM(amt), 0.0) AS total
FROM k GROUP BY month"""

_STATE_ROWS = f"""WITH {_CURRENT_SALES}, {_STD.strip()},
st AS (SELECT v.*, CASE WHEN v.cliente_id = 1 THEN 'walk_in' WHEN s.estado_std IS NULL THEN 'unknown' ELSE s.estado_std END AS state,
              date_trunc('month', v.data_venda)::DATE AS month
       FROM valid_v v LEFT JOIN std_c s ON s.id = v.cliente_id)"""

REVENUE_BY_STATE_SQL = _STATE_ROWS + f"""
SELECT month, state, count(*) AS sales, count(DISTINCT cliente_id) AS customers, {_REV} AS revenue FROM st GROUP BY month, state"""

STATE_MONTH_ROLLUP_SQL = _STATE_ROWS + f"""
SELECT CASE grouping(state, month) WHEN 0 THEN 'state_month' WHEN 1 THEN 'state' WHEN 2 THEN 'month' ELSE 'total' END AS level,
       state, month, count(*) AS sales, {_REV} AS revenue
FROM st GROUP BY CUBE (state, month)"""

TOP_CUSTOMERS_SQL = f"""WITH {_CURRENT_SALES}, {_CUSTOMERS.strip()},
tot AS (SELECT {_REV} AS t FROM valid_v),
pc AS (SELECT cliente_id, count(*) AS sales, {_REV} AS revenue FROM valid_v WHERE cliente_id <> 1 GROUP BY cliente_id),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC, cliente_id ASC) AS rank FROM pc)
SELECT CAST(r.rank AS INTEGER) AS rank, r.cliente_id, c.nome, r.sales, r.revenue,
       CASE WHEN tot.t <> 0 THEN r.revenue / tot.t END AS share
FROM r CROSS JOIN tot LEFT JOIN current_c c ON c.id = r.cliente_id WHERE r.rank <= 100"""

MONTHLY_REVENUE_GROWTH_SQL = f"""WITH {_CURRENT_SALES},
m AS (SELECT date_trunc('month', data_venda)::DATE AS month, count(*) AS sales, {_REV} AS revenue FROM valid_v GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m),
f AS (SELECT cal.month, COALESCE(m.sales, 0) AS sales, COALESCE(m.revenue, 0.0) AS revenue FROM cal LEFT JOIN m USING (month))
SELECT month, sales, revenue, lag(revenue) OVER (ORDER BY month) AS prev_revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY month) <> 0
            THEN (revenue - lag(revenue) OVER (ORDER BY month)) / lag(revenue) OVER (ORDER BY month) END AS growth
FROM f"""

CUSTOMER_RUNNING_REVENUE_SQL = f"""WITH {_CURRENT_SALES},
d AS (SELECT cliente_id, data_venda AS sale_date, {_REV} AS day_revenue, count(*) AS n FROM valid_v GROUP BY 1, 2)
SELECT cliente_id, sale_date, day_revenue,
       SUM(day_revenue) OVER (PARTITION BY cliente_id ORDER BY sale_date) AS cumulative_revenue,
       SUM(n) OVER (PARTITION BY cliente_id ORDER BY sale_date) AS purchases_to_date
FROM d"""

CUSTOMER_RFM_SQL = f"""WITH {_CURRENT_SALES},
pc AS (SELECT cliente_id, CAST(DATE '2026-07-01' - max(data_venda) AS INTEGER) AS recency_days, count(*) AS frequency,
              {_REV} AS monetary FROM valid_v WHERE cliente_id <> 1 GROUP BY cliente_id),
n AS (SELECT count(*) AS n FROM pc)
SELECT cliente_id, recency_days, frequency, monetary,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY recency_days DESC, cliente_id) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY frequency ASC, cliente_id) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (row_number() OVER (ORDER BY monetary ASC, cliente_id) - 1) / n) AS INTEGER) AS m_score
FROM pc CROSS JOIN n"""

NEW_VS_RETURNING_DAILY_SQL = f"""WITH {_CURRENT_SALES},
d AS (SELECT cliente_id, data_venda, {_REV} AS rev FROM valid_v WHERE cliente_id <> 1 GROUP BY 1, 2),
f AS (SELECT *, data_venda = min(data_venda) OVER (PARTITION BY cliente_id) AS is_new FROM d)
SELECT data_venda AS sale_date, count(*) AS buyers, count(*) FILTER (WHERE is_new) AS new_buyers,
       count(*) FILTER (WHERE NOT is_new) AS returning_buyers, COALESCE(SUM(rev) FILTER (WHERE is_new), 0.0) AS new_revenue
FROM f GROUP BY data_venda"""

PRODUCT_SALES_SUMMARY_SQL = f"""WITH {_CURRENT_SALES}
SELECT produto_id, count(*) AS sales, COALESCE(SUM(quantidade), 0) AS units, {_REV} AS revenue,
       count(DISTINCT cliente_id) AS buyers,
       SUM(amt) FILTER (WHERE quantidade > 0) / NULLIF(SUM(CAST(quantidade AS DOUBLE)) FILTER (WHERE quantidade > 0 AND amt IS NOT NULL), 0)
         AS avg_unit_price
FROM valid_v WHERE produto_id IS NOT NULL GROUP BY produto_id"""

CO_PURCHASED_PRODUCTS_SQL = f"""WITH {_CURRENT_SALES},
items AS (SELECT DISTINCT cliente_id, data_venda, produto_id FROM current_v WHERE produto_id IS NOT NULL AND cliente_id <> 1),
b AS (SELECT count(*) AS b FROM (SELECT DISTINCT cliente_id, data_venda FROM items)),
pairs AS (SELECT x.produto_id AS product_a, y.produto_id AS product_b, count(*) AS baskets
          FROM items x JOIN items y ON x.cliente_id = y.cliente_id AND x.data_venda = y.data_venda AND x.produto_id < y.produto_id
          GROUP BY 1, 2)
SELECT product_a, product_b, baskets, baskets / b.b AS support FROM pairs CROSS JOIN b WHERE baskets >= 2"""

UNIT_PRICE_OUTLIERS_SQL = f"""WITH {_CURRENT_SALES},
c AS (SELECT id, produto_id, amt / quantidade AS unit_price FROM valid_v WHERE produto_id IS NOT NULL AND quantidade > 0 AND amt IS NOT NULL),
med AS (SELECT produto_id, median(unit_price) AS med FROM c GROUP BY 1),
dev AS (SELECT c.*, med.med, abs(c.unit_price - med.med) AS a FROM c JOIN med USING (produto_id)),
mad AS (SELECT produto_id, median(a) AS mad FROM dev GROUP BY 1)
SELECT id, produto_id, unit_price, med AS product_median, CASE WHEN mad > 0 THEN (unit_price - med) / mad END AS deviation
FROM dev JOIN mad USING (produto_id) WHERE unit_price <= 0 OR (mad > 0 AND a > 5 * mad)"""

DAILY_VOLUME_ANOMALIES_SQL = f"""WITH {_CURRENT_SALES},
c AS (SELECT data_venda AS d, count(*) AS n FROM current_v GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM c),
s AS (SELECT cal.d, COALESCE(c.n, 0) AS n FROM cal LEFT JOIN c USING (d)),
w AS (SELECT d, n, row_number() OVER (ORDER BY d) AS i,
             avg(n) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS m,
             stddev_pop(n) OVER (ORDER BY d ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS sd FROM s)
SELECT d AS sale_date, n AS sales, m AS trailing_mean, sd AS trailing_std,
       CASE WHEN sd <> 0 THEN (n - m) / sd END AS z_score, COALESCE(abs((n - m) / NULLIF(sd, 0)) > 3, false) AS anomaly
FROM w WHERE i > 28"""

CUSTOMER_UPSERT_SQL = f"WITH {_CUSTOMERS} SELECT * FROM current_c"

CUSTOMER_STANDARDIZE_SQL = f"WITH {_STD} SELECT * FROM std_c"

CONTACT_VALIDATION_SQL = f"""WITH {_CUSTOMERS},
v AS (SELECT id, email, telefone,
             regexp_full_match(lower({_strip('email')}), '[a-z0-9._+-]+@[a-z0-9-]+(\\.[a-z0-9-]+)+') AS email_ok,
             CASE WHEN telefone IS NOT NULL THEN length({_phone_digits('telefone')}) IN (10, 11) END AS phone_ok
      FROM current_c)
SELECT * FROM v WHERE email_ok = false OR phone_ok = false"""

_HISTORY = _CUSTOMERS + f""",
per_landing AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, landed_at ORDER BY source_file DESC,
        nome DESC NULLS LAST, email DESC NULLS LAST, telefone DESC NULLS LAST, cidade DESC NULLS LAST,
        estado DESC NULLS LAST, data_cadastro DESC NULLS LAST, status DESC NULLS LAST) AS rn FROM silver_c) WHERE rn = 1),
flagged AS (
  SELECT *, lag(landed_at) OVER w IS NULL
     OR (nome IS DISTINCT FROM lag(nome) OVER w) OR (email IS DISTINCT FROM lag(email) OVER w)
     OR (telefone IS DISTINCT FROM lag(telefone) OVER w) OR (cidade IS DISTINCT FROM lag(cidade) OVER w)
     OR (estado IS DISTINCT FROM lag(estado) OVER w) OR (data_cadastro IS DISTINCT FROM lag(data_cadastro) OVER w)
     OR (status IS DISTINCT FROM lag(status) OVER w) AS opens
  FROM per_landing WINDOW w AS (PARTITION BY id ORDER BY landed_at)),
history AS (
  SELECT id, nome, email, telefone, cidade, estado, data_cadastro, status,
         CAST(row_number() OVER (PARTITION BY id ORDER BY landed_at) AS INTEGER) AS version,
         landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to
  FROM flagged WHERE opens)"""

CUSTOMER_SCD2_HISTORY_SQL = f"WITH {_HISTORY} SELECT *, valid_to IS NULL AS is_current FROM history"

CUSTOMER_STATUS_TRANSITIONS_SQL = f"""WITH {_HISTORY},
s AS (SELECT id, valid_from, COALESCE(lower(trim(status, ' ')), 'unknown') AS to_status,
             lag(COALESCE(lower(trim(status, ' ')), 'unknown')) OVER (PARTITION BY id ORDER BY version) AS from_status FROM history)
SELECT CAST(date_trunc('month', timezone('UTC', valid_from)) AS DATE) AS month, from_status, to_status,
       count(*) AS transitions, count(DISTINCT id) AS customers
FROM s WHERE from_status IS NOT NULL AND from_status <> to_status GROUP BY ALL"""

SALES_WITH_CUSTOMER_ASOF_SQL = f"""WITH {_CURRENT_SALES}, {_HISTORY.strip()}
SELECT v.id, v.cliente_id, v.data_venda, v.valor_total, h.status AS customer_status, h.estado AS customer_estado,
       h.cidade AS customer_cidade, h.version AS customer_version
FROM current_v v LEFT JOIN history h
  ON h.id = v.cliente_id AND h.valid_from <= v.landed_at AND (h.valid_to IS NULL OR v.landed_at < h.valid_to)"""

ORPHAN_SALES_SQL = f"""WITH {_CURRENT_SALES}, {_CUSTOMERS.strip()}
SELECT cliente_id, count(*) AS sales, min(data_venda) AS first_sale, max(data_venda) AS last_sale, {_REV} AS total_value
FROM valid_v WHERE cliente_id NOT IN (SELECT id FROM current_c) GROUP BY cliente_id"""

CUSTOMERS_WITHOUT_SALES_SQL = f"""WITH {_CURRENT_SALES}, {_CUSTOMERS.strip()}
SELECT id, nome, email, status, data_cadastro, CAST(DATE '2026-06-30' - data_cadastro AS INTEGER) AS days_since_signup
FROM current_c WHERE id NOT IN (SELECT cliente_id FROM current_v)"""

SIGNUP_COHORT_RETENTION_SQL = f"""WITH {_CURRENT_SALES}, {_CUSTOMERS.strip()},
co AS (SELECT id, date_trunc('month', data_cadastro)::DATE AS cohort FROM current_c WHERE id <> 1),
sz AS (SELECT cohort, count(*) AS cohort_size FROM co GROUP BY 1),
act AS (SELECT DISTINCT cliente_id, date_trunc('month', data_venda)::DATE AS m FROM current_v),
j AS (SELECT co.cohort, co.id, CAST(datediff('month', co.cohort, act.m) AS INTEGER) AS months_since
      FROM act JOIN co ON co.id = act.cliente_id)
SELECT j.cohort, months_since, sz.cohort_size, count(DISTINCT j.id) AS active_customers,
       count(DISTINCT j.id) / sz.cohort_size AS retention
FROM j JOIN sz USING (cohort) WHERE months_since >= 0 GROUP BY j.cohort, months_since, sz.cohort_size"""

FIRST_PURCHASE_LAG_SQL = f"""WITH {_CURRENT_SALES}, {_CUSTOMERS.strip()},
f AS (SELECT cliente_id, min(data_venda) AS first_sale FROM current_v GROUP BY 1),
l AS (SELECT date_trunc('month', c.data_cadastro)::DATE AS cohort, CAST(f.first_sale - c.data_cadastro AS INTEGER) AS lag
      FROM f JOIN current_c c ON c.id = f.cliente_id WHERE c.id <> 1)
SELECT cohort, count(*) AS buyers, avg(lag) AS avg_lag_days, min(lag) AS min_lag_days, max(lag) AS max_lag_days,
       count(*) FILTER (WHERE lag = 0) / count(*) AS same_day_share
FROM l GROUP BY cohort"""

SILVER_AS_OF_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM silver_v
WHERE landed_at <= TIMESTAMPTZ '2025-12-31 23:59:59+00'"""

SILVER_CHANGE_FEED_SQL = f"""WITH {_SALES_TYPED},
a AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SALES_ORDER}) AS rn FROM silver_v
      WHERE landed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_SALES_ORDER}) AS rn FROM silver_v
      WHERE landed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00') WHERE rn = 1),
j AS (SELECT a.id AS aid, b.id AS bid, a.valor_total AS av, a.quantidade AS aq, a.metodo_pagto AS am,
             b.valor_total AS bv, b.quantidade AS bq, b.metodo_pagto AS bm,
             (a.cliente_id IS NOT DISTINCT FROM b.cliente_id AND a.produto_id IS NOT DISTINCT FROM b.produto_id
              AND a.data_venda IS NOT DISTINCT FROM b.data_venda AND a.valor_total IS NOT DISTINCT FROM b.valor_total
              AND a.quantidade IS NOT DISTINCT FROM b.quantidade AND a.metodo_pagto IS NOT DISTINCT FROM b.metodo_pagto) AS same
      FROM a FULL OUTER JOIN b ON a.id = b.id)
SELECT COALESCE(bid, aid) AS id,
       CASE WHEN aid IS NULL THEN 'insert' WHEN bid IS NULL THEN 'delete' ELSE 'update' END AS change,
       CASE WHEN bid IS NULL THEN av ELSE bv END AS valor_total,
       CASE WHEN bid IS NULL THEN aq ELSE bq END AS quantidade,
       CASE WHEN bid IS NULL THEN am ELSE bm END AS metodo_pagto
FROM j WHERE aid IS NULL OR bid IS NULL OR NOT same"""

EXACT_DUPLICATE_REPORT_SQL = f"""WITH {_SALES_TYPED},
g AS (SELECT id, count(*) AS copies FROM silver_v GROUP BY id HAVING count(*) >= 2),
v AS (SELECT id, count(*) AS versions FROM (SELECT DISTINCT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto
      FROM silver_v) GROUP BY id)
SELECT g.id, copies, versions, CASE WHEN versions = 1 THEN 'identical' ELSE 'conflicting' END AS kind FROM g JOIN v USING (id)"""

LATE_ROWS_REPORT_SQL = f"""WITH {_SALES_TYPED},
l AS (SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date,
             CAST(CAST(timezone('UTC', landed_at) AS DATE) - data_venda AS INTEGER) AS lag_days FROM silver_v)
SELECT landing_date, count(*) AS rows, count(*) FILTER (WHERE lag_days > 3) AS late_rows, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 3) / count(*) AS late_share
FROM l GROUP BY landing_date"""

DAY_PARTITIONED_WRITE_SQL = f"WITH {_SALES_TYPED} SELECT data_venda AS day, count(*) AS row_count FROM silver_v GROUP BY 1"

CLUSTERED_WRITE_SQL = f"""WITH {_SALES_TYPED}
SELECT data_venda AS day, id, cliente_id,
       row_number() OVER (PARTITION BY data_venda ORDER BY id, cliente_id) - 1 AS file_rank FROM silver_v"""

SALES_DAY_RANGE_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM silver_v
WHERE data_venda BETWEEN DATE '2025-11-24' AND DATE '2025-11-30'"""

LATE_DAY_RELOAD_SQL = f"""WITH {_SALES_TYPED}
SELECT data_venda AS day, count(*) AS row_count FROM silver_v
WHERE landed_at <= TIMESTAMPTZ '2026-03-01 00:00:00+00' GROUP BY 1"""

COMPACT_SILVER_FILES_SQL = f"WITH {_SALES_TYPED} SELECT data_venda AS day, count(*) AS row_count, 1 AS files FROM silver_v GROUP BY 1"

REQUIRED_GUARD_SQL = f"""WITH {_SALES_TYPED}
SELECT column_name, null_count, max(null_count) OVER () = 0 AS load_allowed FROM (
  SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count FROM typed_v
  UNION ALL SELECT 'cliente_id', count(*) FILTER (WHERE cliente_id IS NULL) FROM typed_v
  UNION ALL SELECT 'data_venda', count(*) FILTER (WHERE data_venda IS NULL) FROM typed_v)"""

ROWS_PER_SOURCE_FILE_SQL = f"""WITH {_SALES_TYPED}
SELECT {_base('b.source_file')} AS file_name, f.landed_at, count(*) AS row_count
FROM bronze_v b LEFT JOIN landed_files f ON f.path = b.source_file GROUP BY 1, 2"""

UNREAD_LANDED_OBJECTS_SQL = """
SELECT path, entity, landed_at,
  CASE WHEN contains(regexp_extract(path, '(?:^|/)raw/[^/]+/(.*)$', 1), '/') THEN 'subfolder'
       WHEN regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]') THEN 'hidden'
       ELSE 'extension' END AS reason
FROM landed_files
WHERE contains(regexp_extract(path, '(?:^|/)raw/[^/]+/(.*)$', 1), '/')
   OR regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]') OR NOT ends_with(path, '.csv')"""

CONTRACT_PREFLIGHT_SQL = """
WITH f AS (SELECT DISTINCT contract_key, entity, position, name, type FROM contract_fields),
h AS (SELECT DISTINCT entity, unnest(string_split(header, ',')) AS column_name FROM landed_files
      WHERE header IS NOT NULL AND NOT contains(regexp_extract(path, '(?:^|/)raw/[^/]+/(.*)$', 1), '/')
        AND NOT regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]') AND ends_with(path, '.csv'))
SELECT f.contract_key, f.name AS column_name, f.type,
  CASE f.type WHEN 'INTEGER' THEN 'int' WHEN 'STRING' THEN 'string' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
    WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS spark_type,
  CASE WHEN NOT EXISTS (SELECT 1 FROM h WHERE h.entity = f.entity AND h.column_name = f.name) THEN 'missing'
       WHEN f.type NOT IN ('INTEGER', 'STRING', 'FLOAT', 'DATE', 'TIMESTAMP', 'BOOLEAN') THEN 'unknown_type' ELSE 'ok' END AS status
FROM f"""

CONTRACT_TABLES_SQL = """
WITH f AS (SELECT DISTINCT contract_key, dataset, first_value(partition_field IGNORE NULLS) OVER (PARTITION BY contract_key ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS partition_field,
                  cluster_fields, position, name, type, mode FROM contract_fields),
n AS (SELECT contract_key, max(position) AS n FROM f GROUP BY 1),
cols AS (
  SELECT dataset, contract_key AS table_name, name AS column_name, position,
         CASE type WHEN 'INTEGER' THEN 'int' WHEN 'STRING' THEN 'string' WHEN 'FLOAT' THEN 'float' WHEN 'DATE' THEN 'date'
           WHEN 'TIMESTAMP' THEN 'timestamp' WHEN 'BOOLEAN' THEN 'boolean' ELSE 'string' END AS data_type,
         COALESCE(mode = 'REQUIRED', false) AS required, partition_field,
         CAST(NULLIF(list_position(cluster_fields, name), 0) AS INTEGER) AS cluster_position
  FROM f
  UNION ALL
  SELECT DISTINCT f.dataset, f.contract_key, a.column_name, n.n + a.k, a.data_type, false, f.partition_field, NULL
  FROM f JOIN n USING (contract_key)
  JOIN (VALUES ('bronze', '_source_file', 1, 'string'), ('bronze', '_bronze_ingested_at', 2, 'timestamp'),
               ('silver', 'dw_processed_at', 1, 'timestamp')) a(layer, column_name, k, data_type) ON a.layer = f.dataset)
SELECT dataset, table_name, column_name, CAST(position AS INTEGER) AS position, data_type, required, partition_field, cluster_position
FROM cols"""

QUARANTINE_REJECTED_ROWS_SQL = f"""WITH {_SALES_TYPED},
t AS (SELECT b.*, {_int('id')} AS cid, {_int('cliente_id')} AS ccl, {_date('data_venda')} AS cdv FROM bronze_v b),
r AS (SELECT *, list_filter([
        CASE WHEN id IS NULL THEN 'id:missing' WHEN cid IS NULL THEN 'id:invalid' END,
        CASE WHEN cliente_id IS NULL THEN 'cliente_id:missing' WHEN ccl IS NULL THEN 'cliente_id:invalid' END,
        CASE WHEN data_venda IS NULL THEN 'data_venda:missing' WHEN cdv IS NULL THEN 'data_venda:invalid' END], lambda x: x IS NOT NULL) AS reasons
      FROM t)
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto, canal, loja, cod_autorizacao, observacao,
       {_base('source_file')} AS source_file, reasons
FROM r WHERE len(reasons) > 0"""

BRONZE_SILVER_RECONCILIATION_SQL = f"""WITH {_SALES_TYPED}, {_CUSTOMERS.strip()},
bc AS (SELECT 'clientes' AS entity, {_base('source_file')} AS file_name, count(*) AS bronze_rows FROM bronze_c GROUP BY 1, 2),
sc AS (SELECT 'clientes' AS entity, {_base('source_file')} AS file_name, count(*) AS silver_rows FROM silver_c GROUP BY 1, 2),
bv AS (SELECT 'vendas' AS entity, {_base('source_file')} AS file_name, count(*) AS bronze_rows FROM bronze_v GROUP BY 1, 2),
sv AS (SELECT 'vendas' AS entity, {_base('source_file')} AS file_name, count(*) AS silver_rows FROM silver_v GROUP BY 1, 2),
b AS (SELECT * FROM bc UNION ALL SELECT * FROM bv), s AS (SELECT * FROM sc UNION ALL SELECT * FROM sv)
SELECT b.entity, b.file_name, b.bronze_rows, COALESCE(s.silver_rows, 0) AS silver_rows,
       b.bronze_rows - COALESCE(s.silver_rows, 0) AS dropped_rows
FROM b LEFT JOIN s USING (entity, file_name)"""

FRESHNESS_REPORT_SQL = f"""WITH {_SALES_TYPED}, {_CUSTOMERS.strip()}
SELECT 'vendas' AS entity, (SELECT count(DISTINCT source_file) FROM bronze_v) AS files_read,
       (SELECT max(landed_at) FROM bronze_v) AS last_landed_at, (SELECT max(data_venda) FROM silver_v) AS last_business_date,
       CAST(CAST(timezone('UTC', (SELECT max(landed_at) FROM bronze_v)) AS DATE) - (SELECT max(data_venda) FROM silver_v) AS INTEGER) AS lag_days
UNION ALL
SELECT 'clientes', (SELECT count(DISTINCT source_file) FROM bronze_c), (SELECT max(landed_at) FROM bronze_c),
       (SELECT max(data_cadastro) FROM silver_c),
       CAST(CAST(timezone('UTC', (SELECT max(landed_at) FROM bronze_c)) AS DATE) - (SELECT max(data_cadastro) FROM silver_c) AS INTEGER)"""

_BRONZE_BOTH = f"""
bronze_v AS (SELECT * FROM raw_vendas WHERE {_READ}),
bronze_c AS (SELECT * FROM raw_clientes WHERE {_READ})"""


def _cast_failure_rows(entity: str, table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in cols:
        value = {"INTEGER": _int, "FLOAT": _float, "DATE": _date}.get(kind)
        fail = f"count(*) FILTER (WHERE {name} IS NOT NULL AND ({value(name)}) IS NULL)" if value else "0"
        nan = f"count(*) FILTER (WHERE isnan({value(name)}))" if kind == "FLOAT" else "0"
        frac = (
            f"count(*) FILTER (WHERE contains({_strip(name)}, '.') AND ({value(name)}) IS NOT NULL)"
            if kind == "INTEGER" else "0"
        )
        parts.append(
            f"SELECT '{entity}' AS entity, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS raw_nulls, {fail} AS cast_failures, "
            f"{nan} AS nan_values, {frac} AS truncated FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


_VENDAS_TYPES = [("id", "INTEGER"), ("cliente_id", "INTEGER"), ("produto_id", "INTEGER"), ("data_venda", "DATE"),
                 ("valor_total", "FLOAT"), ("quantidade", "INTEGER"), ("metodo_pagto", "STRING")]
_CLIENTES_TYPES = [("id", "INTEGER"), ("nome", "STRING"), ("email", "STRING"), ("telefone", "STRING"),
                   ("cidade", "STRING"), ("estado", "STRING"), ("data_cadastro", "DATE"), ("status", "STRING")]

CAST_FAILURE_REPORT_SQL = f"""WITH {_BRONZE_BOTH}
{_cast_failure_rows('vendas', 'bronze_v', _VENDAS_TYPES)}
UNION ALL {_cast_failure_rows('clientes', 'bronze_c', _CLIENTES_TYPES)}"""


def _profile_rows(entity: str, table: str, cols: list[tuple[str, str]]) -> str:
    parts = []
    for name, kind in cols:
        if kind == "FLOAT":
            lo = hi = "CAST(NULL AS VARCHAR)"
        elif kind == "DATE":
            lo, hi = f"strftime(min({name}), '%Y-%m-%d')", f"strftime(max({name}), '%Y-%m-%d')"
        else:
            lo, hi = f"CAST(min({name}) AS VARCHAR)", f"CAST(max({name}) AS VARCHAR)"
        parts.append(
            f"SELECT '{entity}' AS entity, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, count(DISTINCT {name}) AS distinct_values, "
            f"{lo} AS min_value, {hi} AS max_value FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


SILVER_COLUMN_PROFILE_SQL = f"""WITH {_SALES_TYPED}, {_CUSTOMERS.strip()}
{_profile_rows('vendas', 'silver_v', _VENDAS_TYPES)}
UNION ALL {_profile_rows('clientes', 'silver_c', _CLIENTES_TYPES)}"""

_VENDAS_RAW = ["id", "cliente_id", "produto_id", "data_venda", "valor_total", "quantidade", "metodo_pagto",
               "canal", "loja", "cod_autorizacao", "observacao"]
_CLIENTES_RAW = ["id", "nome", "email", "telefone", "cidade", "estado", "data_cadastro", "status"]


def _scorecard(entity: str, table: str, raw: list[str], ok: str) -> str:
    cols = ", ".join(raw)
    return f"""SELECT '{entity}' AS entity, landing_date, count(DISTINCT source_file) AS files, SUM(n) AS bronze_rows,
       SUM(rej) AS rejected_rows, SUM(n - 1) AS repeated_rows, SUM(rej) / SUM(n) AS reject_share
FROM (SELECT source_file, CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, {cols}, count(*) AS n,
             count(*) FILTER (WHERE NOT ({ok})) AS rej
      FROM {table} GROUP BY ALL) GROUP BY landing_date"""


DATA_QUALITY_SCORECARD_SQL = f"""WITH {_BRONZE_BOTH}
{_scorecard('vendas', 'bronze_v', _VENDAS_RAW,
            f"({_int('id')}) IS NOT NULL AND ({_int('cliente_id')}) IS NOT NULL AND ({_date('data_venda')}) IS NOT NULL")}
UNION ALL
{_scorecard('clientes', 'bronze_c', _CLIENTES_RAW, f"({_int('id')}) IS NOT NULL AND ({_date('data_cadastro')}) IS NOT NULL")}"""


def _redelivered(entity: str, table: str, raw: list[str]) -> str:
    row = "list_value(" + ", ".join(raw) + ")"
    return f"""f_{entity} AS (SELECT source_file, min(landed_at) AS landed_at, count(*) AS rows,
              list_sort(list({row}::VARCHAR)) AS content FROM {table} GROUP BY source_file),
r_{entity} AS (SELECT '{entity}' AS entity, {_base('source_file')} AS file_name, landed_at, rows,
              first_value({_base('source_file')}) OVER w AS original_file, first_value(landed_at) OVER w AS original_landed_at,
              row_number() OVER w AS rn
       FROM f_{entity} WINDOW w AS (PARTITION BY content ORDER BY landed_at, {_base('source_file')}))"""


REDELIVERED_FILES_SQL = f"""WITH {_redelivered('vendas', 'raw_vendas', _VENDAS_RAW)},
{_redelivered('clientes', 'raw_clientes', _CLIENTES_RAW)}
SELECT entity, file_name, original_file, landed_at, original_landed_at, rows FROM r_vendas WHERE landed_at > original_landed_at
UNION ALL SELECT entity, file_name, original_file, landed_at, original_landed_at, rows FROM r_clientes WHERE landed_at > original_landed_at"""

SCHEMA_DRIFT_REPORT_SQL = """
WITH c AS (SELECT entity, list(name ORDER BY position) AS contract
           FROM (SELECT DISTINCT entity, position, name FROM contract_fields WHERE dataset = 'silver') GROUP BY entity),
f AS (SELECT path, entity, list_transform(string_split(header, ','), lambda h: trim(h)) AS hdr FROM landed_files
      WHERE lower(path) LIKE '%.csv' AND header IS NOT NULL),
j AS (SELECT f.path, f.entity, f.hdr, c.contract,
             list_filter(c.contract, lambda x: NOT list_contains(f.hdr, x)) AS missing,
             list_filter(f.hdr, lambda x: NOT list_contains(c.contract, x)) AS extra,
             list_transform(list_filter(c.contract, lambda x: list_contains(f.hdr, x)), lambda x: list_position(f.hdr, x)) AS pos
      FROM f JOIN c USING (entity))
SELECT path, entity, missing, extra, pos = list_sort(pos) AS in_order, len(missing) > 0 OR pos <> list_sort(pos) AS drifted FROM j"""

PARQUET_SCAN_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto, canal, loja, cod_autorizacao, observacao
FROM bronze_v"""

BRONZE_SINK_SQL = PARQUET_SCAN_SQL

SILVER_SINK_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM silver_v"""

INGEST_TIMESTAMP_SQL = f"WITH {_SALES_TYPED} SELECT count(*) AS rows, count(*) AS stamped_rows, 1 AS distinct_stamps FROM bronze_v"

PROCESSED_TIMESTAMP_SQL = f"WITH {_SALES_TYPED} SELECT count(*) AS rows, count(*) AS stamped_rows, 1 AS distinct_stamps FROM silver_v"

CONTRACT_PROJECT_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM bronze_v"""

CONTRACT_CAST_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM typed_v"""

REQUIRED_FILTER_SQL = f"""WITH {_SALES_TYPED}
SELECT id, cliente_id, produto_id, data_venda, valor_total, quantidade, metodo_pagto FROM typed_v
WHERE id IS NOT NULL AND cliente_id IS NOT NULL AND data_venda IS NOT NULL"""

TRIM_STRINGS_SQL = SILVER_SINK_SQL
