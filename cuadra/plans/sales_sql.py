"""Reference SQL (DuckDB dialect) for the sales queries, used to test them.

Each constant states what one query returns, over the landed tables
registered as views under their own names (``ventas_raw``, ``drop_files``,
``conteo_esperado``). The strict validation and silver steps are spelled out
once as common table expressions and shared by the constants below.
"""

from __future__ import annotations

TAB_SPACE = "' ' || chr(9)"


def _trim(col: str) -> str:
    return f"trim({col}, {TAB_SPACE})"


def _day(col: str) -> str:
    s = f"regexp_replace({_trim(col)}, 'T.*$', '')"

    def ymd(pattern: str, y: int, m: int, d: int) -> str:
        def part(g: int) -> str:
            return f"regexp_extract({s}, '{pattern}', {g})"
        return (f"WHEN regexp_full_match({s}, '{pattern}') THEN try_cast({part(y)} || '-' || "
                f"lpad({part(m)}, 2, '0') || '-' || lpad({part(d)}, 2, '0') AS DATE)")

    return ("CASE "
            + ymd("([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", 1, 2, 3) + " "
            + ymd("([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})", 1, 2, 3) + " "
            + ymd("([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", 3, 1, 2) + " "
            + ymd("([0-9]{4})([0-9]{2})([0-9]{2})", 1, 2, 3) + " END")


NUMBER = "[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _num_text(col: str, comma: bool) -> str:
    t = _trim(col)
    return f"replace({t}, ',', '.')" if comma else t


def _missing(col: str) -> str:
    return f"({col} IS NULL OR lower({_trim(col)}) IN ('', 'na', 'n/a', 'null', 'nan'))"


PARSED_CTE = f"""
lin AS (
  SELECT v.*, f.arrived AS _ingest_ts, f.emisor,
    CASE WHEN nullif({_trim('f.batch_hint')}, '') IS NOT NULL THEN {_trim('f.batch_hint')}
         ELSE sha256(f.file_name || '|' || CAST(f.n_bytes AS VARCHAR) || '|' ||
                     CAST(epoch_us(f.modified) AS VARCHAR)) END AS _batch_id
  FROM ventas_raw v LEFT JOIN drop_files f ON v._source_file = f.file_name
),
p AS (
  SELECT *,
    {_day('fecha')} AS x_day,
    {_trim('id_cliente')} AS x_cli, {_missing('id_cliente')} AS x_cli_missing,
    {_trim('id_producto')} AS x_prod, {_missing('id_producto')} AS x_prod_missing,
    coalesce(regexp_full_match({_num_text('unidades', False)}, '{NUMBER}'), false) AS u_ok,
    try_cast({_num_text('unidades', False)} AS DOUBLE) AS u_val,
    try_cast({_num_text('unidades', False)} AS DECIMAL(38,10)) AS u_dec,
    coalesce(regexp_full_match({_num_text('precio_unitario', True)}, '{NUMBER}'), false) AS p_ok,
    try_cast({_num_text('precio_unitario', True)} AS DOUBLE) AS p_val,
    try_cast({_num_text('precio_unitario', True)} AS DECIMAL(38,10)) AS p_dec
  FROM lin
),
r AS (
  SELECT *, list_filter([
    CASE WHEN x_day IS NULL THEN 'fecha inválida o faltante' END,
    CASE WHEN x_day < DATE '2025-01-01' OR x_day > DATE '2025-12-31' THEN 'fecha fuera de rango' END,
    CASE WHEN x_cli_missing THEN 'id_cliente faltante' END,
    CASE WHEN NOT x_cli_missing AND NOT regexp_full_match(x_cli, 'C[0-9]{{3}}')
         THEN 'id_cliente formato inválido' END,
    CASE WHEN x_prod_missing THEN 'id_producto faltante' END,
    CASE WHEN NOT x_prod_missing AND NOT regexp_full_match(x_prod, 'P[0-9]{{3}}')
         THEN 'id_producto formato inválido' END,
    CASE WHEN NOT u_ok THEN 'unidades no numéricas' END,
    CASE WHEN u_ok AND u_val < 0 THEN 'unidades negativas' END,
    CASE WHEN u_ok AND u_val = 0 THEN 'unidades cero' END,
    CASE WHEN u_ok AND u_val > 100 THEN 'unidades fuera de rango' END,
    CASE WHEN NOT p_ok THEN 'precio no numérico o faltante' END,
    CASE WHEN p_ok AND p_val < 0 THEN 'precio negativo' END,
    CASE WHEN p_ok AND p_val > 1000 THEN 'precio fuera de rango' END
  ], lambda x: x IS NOT NULL) AS _reasons
  FROM p
),
typed AS (
  SELECT _source_file, _line, x_day AS fecha, x_cli AS id_cliente, x_prod AS id_producto,
    nombre_producto, CAST(round(u_dec, 3) AS DECIMAL(18,3)) AS unidades,
    CAST(round(p_dec, 2) AS DECIMAL(18,2)) AS precio_unitario, _ingest_ts, _batch_id
  FROM r WHERE len(_reasons) = 0
),
silver AS (
  SELECT fecha, id_cliente, id_producto, nombre_producto, unidades, precio_unitario,
    CAST(unidades * precio_unitario AS DECIMAL(38,5)) AS importe,
    _ingest_ts, _source_file, _line, _batch_id
  FROM typed
  QUALIFY row_number() OVER (PARTITION BY fecha, id_cliente, id_producto
                             ORDER BY _ingest_ts DESC, _source_file DESC, _line DESC) = 1
)"""


def _with(select: str) -> str:
    return f"WITH {PARSED_CTE}\n{select}"


VALIDATE_STRICT_SQL = _with(
    "SELECT _source_file, _line, len(_reasons) = 0 AS _valid, _reasons, "
    "array_to_string(_reasons, '; ') AS _reason FROM r")

TYPED_SALES_SQL = _with(
    "SELECT _source_file, _line, fecha, id_cliente, id_producto, nombre_producto, unidades, "
    "precio_unitario, _ingest_ts FROM typed")

DEDUPE_LATEST_SQL = _with("SELECT * FROM silver")

SALES_AMOUNTS_SQL = _with(
    "SELECT fecha, id_cliente, id_producto, importe, year(fecha) AS anio, month(fecha) AS mes "
    "FROM silver")

SALES_KPIS_SQL = _with(
    "SELECT CAST(coalesce(sum(importe), 0) AS DECIMAL(38,5)) AS ingresos, count(*) AS transacciones, "
    "coalesce(CAST(sum(importe) AS DOUBLE) / nullif(count(*), 0), 0) AS ticket_medio FROM silver")

SALES_KPIS_DISTINCT_SQL = _with(
    "SELECT CAST(coalesce(sum(importe), 0) AS DECIMAL(38,5)) AS ingresos, count(*) AS lineas, "
    "avg(CAST(importe AS DOUBLE)) AS importe_medio, "
    "CAST(coalesce(sum(unidades), 0) AS DECIMAL(38,3)) AS unidades, "
    "count(DISTINCT id_cliente) AS clientes, count(DISTINCT id_producto) AS productos FROM silver")

PERIOD_BOUNDS_SQL = _with("SELECT min(fecha) AS desde, max(fecha) AS hasta FROM silver")

DAILY_SALES_SQL = _with(
    "SELECT fecha, CAST(sum(unidades * precio_unitario) AS DECIMAL(38,5)) AS importe_total, "
    "count(*) AS lineas FROM silver GROUP BY fecha")

DAILY_SUMMARY_SQL = _with(
    "SELECT fecha, CAST(sum(importe) AS DECIMAL(38,5)) AS importe_total, count(*) AS transacciones "
    "FROM silver WHERE precio_unitario <= 150.00 GROUP BY fecha")

DAILY_CUSTOMERS_SQL = _with(
    "SELECT fecha, CAST(sum(importe) AS DECIMAL(38,5)) AS importe_total, "
    "count(DISTINCT id_cliente) AS clientes FROM silver GROUP BY fecha ORDER BY fecha")

PRODUCT_REVENUE_SQL = _with(
    "SELECT id_producto, CAST(sum(importe) AS DECIMAL(38,5)) AS importe FROM silver "
    "GROUP BY id_producto ORDER BY importe DESC, id_producto")

MONTHLY_SALES_SQL = _with(
    "SELECT CAST(date_trunc('month', fecha) AS DATE) AS mes, "
    "CAST(sum(importe) AS DECIMAL(38,5)) AS importe_total, count(*) AS lineas, "
    "CAST(sum(unidades) AS DECIMAL(38,3)) AS unidades FROM silver GROUP BY 1")

CUSTOMER_AVERAGE_SQL = _with(
    "SELECT id_cliente, count(*) AS lineas, CAST(sum(importe) AS DECIMAL(38,5)) AS importe_total, "
    "CAST(sum(importe) AS DOUBLE) / count(*) AS importe_medio FROM silver GROUP BY id_cliente")

COUNT_ABOVE_CAP_SQL = _with("SELECT count(*) FILTER (WHERE precio_unitario > 150.00) AS n FROM silver")

SALES_PROFILE_SQL = _with("""
SELECT measure, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  max(v) AS max
FROM (SELECT 'unidades' AS measure, CAST(unidades AS DOUBLE) AS v FROM silver
      UNION ALL SELECT 'precio_unitario', CAST(precio_unitario AS DOUBLE) FROM silver
      UNION ALL SELECT 'importe', CAST(importe AS DOUBLE) FROM silver)
GROUP BY measure""")

LAYER_COUNTS_SQL = _with("""
SELECT b.n AS bronze, s.n AS silver, q.n AS quarantine, b.n - s.n - q.n AS duplicates
FROM (SELECT count(*) AS n FROM r) b, (SELECT count(*) AS n FROM silver) s,
     (SELECT count(*) AS n FROM r WHERE len(_reasons) > 0) q""")

FILE_COUNTS_SQL = _with(
    "SELECT _source_file, count(*) FILTER (WHERE len(_reasons) = 0) AS valid, "
    "count(*) FILTER (WHERE len(_reasons) > 0) AS invalid, count(*) AS total FROM r "
    "GROUP BY _source_file")

QUARANTINE_RATE_SQL = _with(
    "SELECT count(*) AS total, count(*) FILTER (WHERE len(_reasons) > 0) AS rejected, "
    "coalesce(100.0 * count(*) FILTER (WHERE len(_reasons) > 0) / nullif(count(*), 0), 0) AS pct "
    "FROM r")

REASON_COUNTS_SQL = _with(
    "SELECT reason, count(*) AS lines FROM (SELECT unnest(_reasons) AS reason FROM r) GROUP BY reason")

TOP_REASONS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY lines DESC, reason) AS INTEGER) AS rank, reason, lines "
    "FROM (SELECT reason, count(*) AS lines FROM (SELECT unnest(_reasons) AS reason FROM r) "
    "GROUP BY reason) ORDER BY lines DESC, reason LIMIT 3")

TOP_PRODUCTS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY importe DESC, id_producto) AS INTEGER) AS rank, "
    "id_producto, importe FROM (SELECT id_producto, CAST(sum(importe) AS DECIMAL(38,5)) AS importe "
    "FROM silver WHERE precio_unitario <= 150.00 GROUP BY id_producto) "
    "ORDER BY importe DESC, id_producto LIMIT 5")

TOP_PRODUCTS_UNITS_SQL = _with(
    "SELECT CAST(row_number() OVER (ORDER BY importe DESC, id_producto) AS INTEGER) AS rank, "
    "id_producto, importe, unidades FROM (SELECT id_producto, "
    "CAST(sum(importe) AS DECIMAL(38,5)) AS importe, CAST(sum(unidades) AS DECIMAL(38,3)) AS unidades "
    "FROM silver GROUP BY id_producto) ORDER BY importe DESC, id_producto LIMIT 5")

LATEST_DAYS_SQL = _with(
    "SELECT fecha, CAST(sum(importe) AS DECIMAL(38,5)) AS importe_total, count(*) AS transacciones "
    "FROM silver WHERE precio_unitario <= 150.00 GROUP BY fecha ORDER BY fecha DESC LIMIT 20")

BATCH_FINGERPRINT_SQL = f"""
SELECT file_name,
  CASE WHEN nullif({_trim('batch_hint')}, '') IS NOT NULL THEN {_trim('batch_hint')}
       ELSE sha256(file_name || '|' || CAST(n_bytes AS VARCHAR) || '|' ||
                   CAST(epoch_us(modified) AS VARCHAR)) END AS _batch_id,
  CASE WHEN nullif({_trim('batch_hint')}, '') IS NOT NULL THEN 'supplied' ELSE 'fingerprint' END
    AS source
FROM drop_files"""

DROP_MANIFEST_SQL = """
SELECT f.file_name, f.fmt,
  row_number() OVER (ORDER BY f.arrived, f.file_name, f.fmt) AS rank,
  f.arrived AS _ingest_ts,
  CASE WHEN f.fmt = 'csv' THEN f.header END AS csv_header,
  CASE WHEN f.fmt = 'csv' THEN coalesce(list_contains(f.header, 'nombre_producto'), false)
       ELSE true END AS has_name,
  coalesce(c.n, 0) AS n_lines
FROM drop_files f LEFT JOIN (SELECT _source_file, count(*) AS n FROM ventas_raw GROUP BY 1) c
  ON c._source_file = f.file_name"""

DAILY_VS_EXPECTED_SQL = _with("""
SELECT coalesce(a.fecha, e.fecha) AS fecha, coalesce(a.emisor, e.emisor) AS emisor,
  coalesce(a.actual, 0) AS actual, coalesce(e.expected, 0) AS expected,
  coalesce(a.actual, 0) - coalesce(e.expected, 0) AS diff
FROM (SELECT x_day AS fecha, emisor, count(*) AS actual FROM p
      WHERE x_day IS NOT NULL AND emisor IS NOT NULL GROUP BY 1, 2) a
FULL OUTER JOIN (SELECT fecha, emisor, max(lineas) AS expected
                 FROM (SELECT DISTINCT * FROM conteo_esperado) GROUP BY 1, 2) e
  ON a.fecha = e.fecha AND a.emisor = e.emisor""")

BATCH_QUALITY_SUMMARY_SQL = _with("""
SELECT l._batch_id, l.lines, l.rejected, coalesce(s.n, 0) AS in_silver,
  l.lines - l.rejected - coalesce(s.n, 0) AS superseded
FROM (SELECT _batch_id, count(*) AS lines, count(*) FILTER (WHERE len(_reasons) > 0) AS rejected
      FROM r GROUP BY 1) l
LEFT JOIN (SELECT _batch_id, count(*) AS n FROM silver GROUP BY 1) s ON l._batch_id = s._batch_id""")

PARSE_MONEY_SQL = f"""
SELECT precio_unitario AS precio_text,
  CASE WHEN regexp_full_match({_num_text('precio_unitario', True)}, '{NUMBER}')
       THEN CAST(round(try_cast({_num_text('precio_unitario', True)} AS DECIMAL(38,10)), 2)
                 AS DECIMAL(18,2)) END AS value
FROM (SELECT DISTINCT precio_unitario FROM ventas_raw WHERE precio_unitario IS NOT NULL)"""

SHARE_OF_TOP_SQL = _with("""
SELECT rank, id_producto, importe,
  CAST(CAST(round_even(100 * CAST(importe AS DOUBLE) /
       CASE WHEN sum(importe) OVER () = 0 THEN 1 ELSE CAST(sum(importe) OVER () AS DOUBLE) END, 0)
       AS BIGINT) AS VARCHAR) || '%' AS pct
FROM (SELECT CAST(row_number() OVER (ORDER BY importe DESC, id_producto) AS INTEGER) AS rank,
             id_producto, importe
      FROM (SELECT id_producto, CAST(sum(importe) AS DECIMAL(38,5)) AS importe FROM silver
            WHERE precio_unitario <= 150.00 GROUP BY id_producto)
      ORDER BY importe DESC, id_producto LIMIT 5)
ORDER BY rank""")

SHARE_OF_TOTAL_SQL = _with("""
SELECT id_producto, importe,
  CASE WHEN t = 0 THEN 0 ELSE 100.0 * CAST(importe AS DOUBLE) / CAST(t AS DOUBLE) END AS share,
  CAST(CAST(round_even(CASE WHEN t = 0 THEN 0 ELSE 100.0 * CAST(importe AS DOUBLE) / CAST(t AS DOUBLE) END, 0)
       AS BIGINT) AS VARCHAR) || '%' AS pct
FROM (SELECT id_producto, CAST(sum(importe) AS DECIMAL(38,5)) AS importe,
             sum(sum(importe)) OVER () AS t
      FROM silver GROUP BY id_producto)""")

DAILY_EXTREMES_SQL = _with("""
SELECT fecha, importe_total,
  CASE WHEN p IS NULL OR n IS NULL THEN NULL
       WHEN importe_total > p AND importe_total > n THEN 'pico'
       WHEN importe_total < p AND importe_total < n THEN 'valle' END AS flag
FROM (SELECT fecha, importe_total, lag(importe_total) OVER (ORDER BY fecha) AS p,
             lead(importe_total) OVER (ORDER BY fecha) AS n
      FROM (SELECT fecha, CAST(sum(unidades * precio_unitario) AS DECIMAL(38,5)) AS importe_total
            FROM silver GROUP BY fecha))""")

WEEKLY_PRODUCT_MOVERS_SQL = _with("""
, w AS (SELECT CAST(date_trunc('week', fecha) AS DATE) AS semana, id_producto, sum(importe) AS v
        FROM silver GROUP BY ALL),
weeks AS (SELECT CAST(unnest(generate_series(min(semana) + 7, max(semana), INTERVAL 7 DAY)) AS DATE) AS semana FROM w),
m AS (SELECT s.semana, p.id_producto, coalesce(a.v, 0) AS importe, coalesce(b.v, 0) AS importe_previo
      FROM weeks s CROSS JOIN (SELECT DISTINCT id_producto FROM w) p
      LEFT JOIN w a ON a.semana = s.semana AND a.id_producto = p.id_producto
      LEFT JOIN w b ON b.semana = s.semana - 7 AND b.id_producto = p.id_producto)
SELECT semana, id_producto,
       row_number() OVER (PARTITION BY semana ORDER BY abs(importe - importe_previo) DESC, id_producto) AS rank,
       importe, importe_previo, importe - importe_previo AS cambio
FROM m WHERE importe <> importe_previo""")

QUARANTINE_TREND_SQL = _with("""
, s AS (SELECT CAST(date_trunc('week', f.arrived) AS DATE) AS semana, f.emisor, r._reasons
        FROM r JOIN drop_files f ON f.file_name = r._source_file),
t AS (SELECT semana, emisor, count(*) AS total FROM s GROUP BY ALL),
c AS (SELECT semana, emisor, reason, count(*) AS lines
      FROM (SELECT semana, emisor, unnest(_reasons) AS reason FROM s) GROUP BY ALL)
SELECT c.semana, c.emisor, c.reason, c.lines, t.total, 100.0 * c.lines / t.total AS pct,
       c.lines - coalesce(b.lines, 0) AS cambio
FROM c JOIN t USING (semana, emisor)
LEFT JOIN c b ON b.semana = c.semana - 7 AND b.emisor = c.emisor AND b.reason = c.reason""")

REDELIVERED_FILES_SQL = """
WITH c AS (
  SELECT _source_file AS file_name, count(*) AS lineas,
    list({'l': _line, 'a': fecha, 'b': id_cliente, 'c': id_producto, 'd': nombre_producto, 'e': unidades,
          'f': precio_unitario, 'g': canal, 'h': _corrupt_record} ORDER BY _line) AS content
  FROM ventas_raw GROUP BY _source_file),
o AS (SELECT file_name, lineas, first_value(file_name) OVER (PARTITION BY content ORDER BY arrived, file_name) AS first
      FROM c JOIN drop_files USING (file_name))
SELECT file_name, nullif(first, file_name) AS original, lineas FROM o"""

MONTH_CLOSE_CHANGES_SQL = _with("""
, closed AS (
  SELECT * FROM typed WHERE _ingest_ts < date_trunc('month', fecha) + INTERVAL 1 MONTH
  QUALIFY row_number() OVER (PARTITION BY fecha, id_cliente, id_producto
                             ORDER BY _ingest_ts DESC, _source_file DESC, _line DESC) = 1)
SELECT CAST(date_trunc('month', s.fecha) AS DATE) AS mes,
  coalesce(sum(c.unidades * c.precio_unitario), 0) AS importe_cierre, sum(s.importe) AS importe_actual,
  sum(s.importe) - coalesce(sum(c.unidades * c.precio_unitario), 0) AS cambio,
  count(*) FILTER (WHERE c.fecha IS NULL) AS nuevas,
  count(*) FILTER (WHERE c.unidades <> s.unidades OR c.precio_unitario <> s.precio_unitario) AS corregidas
FROM silver s LEFT JOIN closed c USING (fecha, id_cliente, id_producto) GROUP BY 1""")

SALES_HISTORY_SQL = _with("""
, a AS (SELECT * FROM typed
        QUALIFY row_number() OVER (PARTITION BY fecha, id_cliente, id_producto, _ingest_ts
                                   ORDER BY _source_file DESC, _line DESC) = 1),
v AS (SELECT * FROM a
      WINDOW k AS (PARTITION BY fecha, id_cliente, id_producto ORDER BY _ingest_ts)
      QUALIFY lag(unidades) OVER k IS DISTINCT FROM unidades
           OR lag(precio_unitario) OVER k IS DISTINCT FROM precio_unitario)
SELECT fecha, id_cliente, id_producto, row_number() OVER k AS version, unidades, precio_unitario,
       _ingest_ts AS desde, lead(_ingest_ts) OVER k AS hasta
FROM v WINDOW k AS (PARTITION BY fecha, id_cliente, id_producto ORDER BY _ingest_ts)""")

PRICE_VS_LIST_SQL = _with(f"""
, cat AS (
  SELECT {_trim('id')} AS id_producto, CAST(_ingest_ts AS DATE) AS dia, _ingest_ts, _source_file, _line,
    CAST(round(try_cast({_num_text('precio_lista', True)} AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS precio
  FROM productos_raw
  WHERE regexp_full_match({_trim('id')}, 'P[0-9]{{3}}') AND {_trim('nombre')} <> '' AND {_trim('categoria')} <> ''
    AND regexp_full_match({_num_text('precio_lista', True)}, '{NUMBER}')
    AND try_cast({_num_text('precio_lista', True)} AS DOUBLE) >= 0),
s AS (
  SELECT s.id_producto, s.importe, s.unidades,
    (SELECT arg_max(c.precio, (c._ingest_ts, c._source_file, c._line)) FROM cat c
     WHERE c.id_producto = s.id_producto AND c.dia <= s.fecha) AS precio
  FROM silver s),
t AS (
  SELECT id_producto, count(precio) AS lineas, count(*) - count(precio) AS sin_lista,
    coalesce(sum(importe) FILTER (WHERE precio IS NOT NULL), 0) AS importe,
    coalesce(sum(unidades * precio), 0) AS importe_lista
  FROM s GROUP BY id_producto)
SELECT *, CASE WHEN importe_lista <> 0 THEN 100 * CAST(importe - importe_lista AS DOUBLE) / CAST(importe_lista AS DOUBLE)
          END AS desvio_pct FROM t""")
