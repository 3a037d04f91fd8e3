"""Reference SQL (DuckDB dialect) stating what the fact, statement, KPI and
request queries return, written independently of the DataFrame plans.  Tests
run each over the same tables (registered as views under their names) and
compare the results with the Spark jobs.
"""

# Status of every landed fact row under the append rules.
FACT_STATUS_CTE = """
WITH staged AS (
  SELECT *,
    (coalesce(length(taxonomy) > 32, false) OR coalesce(length(unit) > 32, false)
     OR coalesce(length(accn) > 32, false) OR coalesce(length(frame) > 32, false)
     OR coalesce(length(tag) > 128, false) OR coalesce(length(fp) > 16, false)
     OR coalesce(length(form) > 16, false)) AS too_long
  FROM fact_rows
),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY too_long, cik, taxonomy, tag, unit, period_end, accn
                       ORDER BY batch_id, src_pos) AS key_rank,
    min(batch_id) OVER (PARTITION BY too_long, cik, taxonomy, tag, unit, period_end, accn,
                        period_start, fy, fp, form, filed, frame, val) AS first_batch
  FROM staged
),
fact_status AS (
  SELECT *,
    CASE WHEN too_long THEN 'too_long'
         WHEN accn IS NOT NULL AND key_rank > 1 THEN 'duplicate_key'
         WHEN accn IS NULL AND batch_id > first_batch THEN 'duplicate_row'
         ELSE 'accepted' END AS status
  FROM ranked
),
facts AS (SELECT * FROM fact_status WHERE status = 'accepted'),
periodic AS (
  SELECT *, CASE WHEN form IN ('10-K', '20-F', '40-F') THEN 'FY' WHEN form = '10-Q' THEN 'Q' END AS period
  FROM facts
),
unit_rank AS (
  SELECT unit, min(unit_rank) AS unit_rank FROM unit_ranks WHERE mapping_name = 'standard' GROUP BY unit
),
resolved_ranked AS (
  SELECT p.*, coalesce(u.unit_rank, 2147483647) AS urank,
    row_number() OVER (PARTITION BY cik, period, taxonomy, tag, period_end
                       ORDER BY coalesce(filed, DATE '1900-01-01') DESC, coalesce(u.unit_rank, 2147483647),
                                accn DESC NULLS LAST, batch_id, src_pos) AS res_rank
  FROM periodic p LEFT JOIN unit_rank u USING (unit)
  WHERE period IS NOT NULL AND val IS NOT NULL
),
resolved AS (SELECT * FROM resolved_ranked WHERE res_rank = 1),
rules AS (
  SELECT DISTINCT line, line_pos, priority, taxonomy, tag FROM tag_mappings WHERE mapping_name = 'standard'
),
coalesced_ranked AS (
  SELECT r.cik, r.period, m.line, r.period_end, r.val, r.tag, r.unit, r.accn, r.filed,
    row_number() OVER (PARTITION BY r.cik, r.period, m.line, r.period_end ORDER BY m.priority) AS line_rank
  FROM resolved r JOIN rules m ON r.taxonomy = m.taxonomy AND r.tag = m.tag
),
coalesced AS (SELECT * EXCLUDE (line_rank) FROM coalesced_ranked WHERE line_rank = 1),
quarterly AS (
  SELECT *, row_number() OVER (PARTITION BY cik, line ORDER BY period_end DESC) AS recency
  FROM coalesced WHERE period = 'Q'
)
"""

FACT_APPEND_SQL = FACT_STATUS_CTE + """
SELECT batch_id, src_pos, cik, status FROM fact_status
"""

FORM_FILTER_SQL = FACT_STATUS_CTE + """
SELECT batch_id, src_pos, cik, taxonomy, tag, unit, period_end, form, period
FROM periodic WHERE period IS NOT NULL
"""

LATEST_PER_END_SQL = FACT_STATUS_CTE + """
SELECT cik, period, taxonomy, tag, period_end, unit, val, accn, filed, form, batch_id, src_pos FROM resolved
"""

LATEST_FACT_FOR_PERIOD_SQL = FACT_STATUS_CTE + """
SELECT cik, period, taxonomy, tag, unit, period_end, val, filed, accn, form, batch_id, src_pos FROM (
  SELECT *, row_number() OVER (PARTITION BY cik, period, taxonomy, tag, unit, period_end
                               ORDER BY filed DESC NULLS FIRST, accn DESC NULLS FIRST, batch_id, src_pos) AS r
  FROM periodic WHERE period IS NOT NULL
) WHERE r = 1
"""

BEST_UNIT_SQL = FACT_STATUS_CTE + """
SELECT cik, taxonomy, tag, unit FROM (
  SELECT f.cik, f.taxonomy, f.tag, f.unit,
    row_number() OVER (PARTITION BY f.cik, f.taxonomy, f.tag
                       ORDER BY coalesce(u.unit_rank, 2147483647), f.batch_id, f.src_pos) AS r
  FROM facts f LEFT JOIN unit_rank u USING (unit)
) WHERE r = 1
"""

TAG_TO_LINE_SQL = FACT_STATUS_CTE + """
SELECT p.batch_id, p.src_pos, p.cik, p.period, p.period_end, m.line, m.priority, p.taxonomy, p.tag, p.unit, p.val
FROM periodic p JOIN rules m ON p.taxonomy = m.taxonomy AND p.tag = m.tag
WHERE p.period IS NOT NULL
"""

LINE_COALESCE_SQL = FACT_STATUS_CTE + """
SELECT cik, period, line, period_end, val, tag, unit, accn, filed FROM coalesced
"""

STATEMENT_HISTORY_SQL = FACT_STATUS_CTE + """
SELECT cik, period, period_end,
  max(val) FILTER (WHERE line = 'revenue') AS revenue,
  max(val) FILTER (WHERE line = 'cogs') AS cogs,
  max(val) FILTER (WHERE line = 'sga') AS sga,
  max(val) FILTER (WHERE line = 'da') AS da,
  max(val) FILTER (WHERE line = 'operating_income') AS operating_income,
  max(val) FILTER (WHERE line = 'net_income') AS net_income,
  max(val) FILTER (WHERE line = 'interest_expense') AS interest_expense,
  max(val) FILTER (WHERE line = 'income_tax') AS income_tax,
  max(val) FILTER (WHERE line = 'capex') AS capex,
  max(val) FILTER (WHERE line = 'cash') AS cash,
  max(val) FILTER (WHERE line = 'total_debt') AS total_debt
FROM coalesced GROUP BY cik, period, period_end
"""

PERIOD_ENDS_SQL = FACT_STATUS_CTE + """
SELECT cik, period, period_end,
  CAST(dense_rank() OVER (PARTITION BY cik, period ORDER BY period_end DESC) AS INTEGER) AS recency
FROM (SELECT DISTINCT cik, period, period_end FROM periodic WHERE period IS NOT NULL)
"""

TRAILING_VALUES_SQL = FACT_STATUS_CTE + """
SELECT cik, line, CAST(recency AS INTEGER) AS rank, period_end, val FROM quarterly WHERE recency <= 4
"""

TTM_REVENUE_SQL = FACT_STATUS_CTE + """
SELECT cik, sum(val) AS ttm_revenue FROM quarterly WHERE line = 'revenue' AND recency <= 4 GROUP BY cik
"""

TTM_EBITDA_SQL = FACT_STATUS_CTE + """
SELECT o.cik, o.s + d.s AS ttm_ebitda
FROM (SELECT cik, sum(val) AS s FROM quarterly WHERE line = 'operating_income' AND recency <= 4 GROUP BY cik) o
JOIN (SELECT cik, sum(val) AS s FROM quarterly WHERE line = 'da' AND recency <= 4 GROUP BY cik) d USING (cik)
"""

LATEST_BALANCES_SQL = FACT_STATUS_CTE + """
SELECT cik,
  max(val) FILTER (WHERE line = 'cash') AS cash,
  max(period_end) FILTER (WHERE line = 'cash') AS cash_end,
  max(val) FILTER (WHERE line = 'total_debt') AS total_debt,
  max(period_end) FILTER (WHERE line = 'total_debt') AS debt_end
FROM quarterly WHERE recency = 1 AND line IN ('cash', 'total_debt') GROUP BY cik
"""

TTM_WINDOW_DETAIL_SQL = FACT_STATUS_CTE + """
SELECT cik, line, CAST(count(*) AS INTEGER) AS n_used, min(period_end) AS first_end, max(period_end) AS last_end,
  CAST(date_diff('day', min(period_end), max(period_end)) AS INTEGER) AS span_days, sum(val) AS total
FROM quarterly WHERE recency <= 4 AND line IN ('revenue', 'operating_income', 'da') GROUP BY cik, line
"""

LATEST_ANNUAL_LINES_SQL = FACT_STATUS_CTE + """
SELECT cik, line, period_end, val, tag, unit FROM (
  SELECT *, row_number() OVER (PARTITION BY cik, line ORDER BY period_end DESC) AS r
  FROM coalesced WHERE period = 'FY'
) WHERE r = 1
"""

QUARTER_GAPS_SQL = FACT_STATUS_CTE + """
SELECT cik, prev_end, next_end, CAST(date_diff('day', prev_end, next_end) AS INTEGER) AS days FROM (
  SELECT cik, lag(period_end) OVER (PARTITION BY cik ORDER BY period_end) AS prev_end, period_end AS next_end
  FROM coalesced WHERE period = 'Q' AND line = 'revenue'
) WHERE prev_end IS NOT NULL AND date_diff('day', prev_end, next_end) > 200
"""

SUMMED_TOTAL_DEBT_SQL = FACT_STATUS_CTE + """
SELECT cik, period, period_end, sum(val) AS debt_sum, CAST(count(*) AS INTEGER) AS n_tags,
  count(DISTINCT unit) > 1 AS mixed_units,
  arg_min(val, CASE tag WHEN 'DebtCurrent' THEN 1 WHEN 'LongTermDebtCurrent' THEN 2 ELSE 3 END) AS first_debt
FROM resolved
WHERE taxonomy = 'us-gaap' AND tag IN ('DebtCurrent', 'LongTermDebtCurrent', 'LongTermDebtNoncurrent')
GROUP BY cik, period, period_end
"""

RESTATEMENT_CHANGES_SQL = FACT_STATUS_CTE + """
, valued AS (SELECT * FROM periodic WHERE period IS NOT NULL AND val IS NOT NULL),
first_version AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cik, period, taxonomy, tag, period_end
                                 ORDER BY coalesce(filed, DATE '1900-01-01'), batch_id, src_pos) AS r
    FROM valued) WHERE r = 1
),
counts AS (
  SELECT cik, period, taxonomy, tag, period_end, count(*) AS n_versions, count(DISTINCT val) AS n_values
  FROM valued GROUP BY ALL
)
SELECT c.cik, c.period, c.taxonomy, c.tag, c.period_end, c.n_versions, c.n_values,
  f.val AS earliest_val, f.filed AS earliest_filed, w.val AS latest_val, w.filed AS latest_filed,
  w.val - f.val AS change
FROM counts c
JOIN first_version f USING (cik, period, taxonomy, tag, period_end)
JOIN resolved w USING (cik, period, taxonomy, tag, period_end)
WHERE c.n_values > 1
"""

MIXED_UNIT_PERIODS_SQL = FACT_STATUS_CTE + """
SELECT v.cik, v.period, v.taxonomy, v.tag, v.period_end, list_sort(list(DISTINCT v.unit)) AS units,
  any_value(w.unit) AS chosen_unit
FROM periodic v JOIN resolved w USING (cik, period, taxonomy, tag, period_end)
WHERE v.period IS NOT NULL AND v.val IS NOT NULL
GROUP BY v.cik, v.period, v.taxonomy, v.tag, v.period_end
HAVING count(DISTINCT v.unit) >= 2
"""

AMENDMENT_OVERRIDES_SQL = FACT_STATUS_CTE + """
SELECT a.cik, a.aperiod AS period, a.taxonomy, a.tag, a.period_end, a.accn, a.val AS amended_val, a.filed AS amended_filed,
  w.val AS resolved_val, w.filed AS resolved_filed
FROM (SELECT *, CASE form WHEN '10-K/A' THEN 'FY' WHEN '10-Q/A' THEN 'Q' END AS aperiod FROM facts) a
JOIN resolved w ON w.cik = a.cik AND w.period = a.aperiod AND w.taxonomy = a.taxonomy AND w.tag = a.tag
  AND w.period_end = a.period_end
WHERE a.val IS NOT NULL
  AND coalesce(w.filed, DATE '1900-01-01') < coalesce(a.filed, DATE '1900-01-01') AND w.val <> a.val
"""

UNMAPPED_TAG_USAGE_SQL = FACT_STATUS_CTE + """
SELECT taxonomy, tag, count(DISTINCT cik) AS n_companies, count(*) AS n_facts, max(filed) AS last_filed
FROM facts f WHERE NOT EXISTS (SELECT 1 FROM rules m WHERE m.taxonomy = f.taxonomy AND m.tag = f.tag)
GROUP BY taxonomy, tag
"""

COMPANY_FACT_PROFILE_SQL = FACT_STATUS_CTE + """
SELECT cik, count(*) AS n_facts, count(DISTINCT (taxonomy, tag)) AS n_concepts,
  min(period_end) AS first_end, max(period_end) AS last_end, max(filed) AS last_filed,
  count(DISTINCT batch_id) AS n_batches, coalesce(bool_or(form = '10-Q'), false) AS has_quarterly
FROM facts GROUP BY cik
"""

FILING_INDEX_SQL = FACT_STATUS_CTE + """
SELECT cik, accn, coalesce(list_sort(list(DISTINCT form) FILTER (WHERE form IS NOT NULL)), []) AS forms,
  min(filed) AS first_filed, max(filed) AS last_filed, count(*) AS n_facts, min(batch_id) AS first_batch
FROM facts WHERE accn IS NOT NULL GROUP BY cik, accn
"""

DUPLICATE_FACT_REPORT_SQL = FACT_STATUS_CTE + """
SELECT d.cik, d.taxonomy, d.tag, d.unit, d.period_end, d.accn, a.batch_id, a.src_pos,
  count(*) AS n_duplicates,
  bool_or(d.val IS DISTINCT FROM a.val) AS val_differs,
  bool_or(d.period_start IS DISTINCT FROM a.period_start) AS start_differs
FROM fact_status d JOIN facts a
  ON a.cik = d.cik AND a.taxonomy = d.taxonomy AND a.tag = d.tag AND a.unit = d.unit
  AND a.period_end = d.period_end AND a.accn = d.accn
WHERE d.status = 'duplicate_key'
GROUP BY d.cik, d.taxonomy, d.tag, d.unit, d.period_end, d.accn, a.batch_id, a.src_pos
"""

TAG_COMPANY_COUNT_SQL = """
SELECT taxonomy, tag, CAST(count(DISTINCT cik) AS DOUBLE) AS n_companies FROM fact_rows GROUP BY taxonomy, tag
"""

PEER_SET_SQL = r"""
SELECT request_id, 0 AS pos, upper(target) AS ticker FROM pack_requests
UNION ALL
SELECT request_id, CAST(row_number() OVER (PARTITION BY request_id ORDER BY i) AS INTEGER) AS pos, t AS ticker
FROM (
  SELECT request_id, u.i,
    upper(regexp_replace(u.p, '^[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\p{Z}\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS t
  FROM pack_requests, unnest(string_split(coalesce(peers, ''), ',')) WITH ORDINALITY AS u(p, i)
) WHERE t <> ''
"""

TICKER_DIRECTORY_SCAN_SQL = """
SELECT landed_at, CAST(entry_key AS BIGINT) AS entry_pos, cik_str AS cik, ticker, title AS name
FROM ticker_directory
"""

# Both mappings resolved on their own, then compared value by value.
MAPPING_CHANGE_IMPACT_SQL = FACT_STATUS_CTE + """,
ranks AS (SELECT mapping_name, unit, min(unit_rank) AS unit_rank FROM unit_ranks GROUP BY ALL),
names AS (SELECT DISTINCT mapping_name FROM tag_mappings WHERE mapping_name IN ('standard', 'extended')),
winners AS (
  SELECT n.mapping_name, p.* FROM periodic p CROSS JOIN names n
  LEFT JOIN ranks r ON r.mapping_name = n.mapping_name AND r.unit = p.unit
  WHERE period IS NOT NULL AND val IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY n.mapping_name, cik, period, taxonomy, tag, period_end
                             ORDER BY coalesce(filed, DATE '1900-01-01') DESC, coalesce(r.unit_rank, 2147483647),
                                      accn DESC NULLS LAST, batch_id, src_pos) = 1
),
lines AS (
  SELECT w.mapping_name, w.cik, w.period, m.line, w.period_end, w.val, w.tag
  FROM winners w JOIN tag_mappings m USING (mapping_name, taxonomy, tag)
  QUALIFY row_number() OVER (PARTITION BY w.mapping_name, cik, period, line, period_end ORDER BY m.priority) = 1
)
SELECT cik, period, line, period_end,
  CASE WHEN o.val IS NULL THEN 'added' WHEN n.val IS NULL THEN 'removed' ELSE 'changed' END AS change,
  o.val AS old_val, o.tag AS old_tag, n.val AS new_val, n.tag AS new_tag
FROM (SELECT * FROM lines WHERE mapping_name = 'standard') o
FULL JOIN (SELECT * FROM lines WHERE mapping_name = 'extended') n USING (cik, period, line, period_end)
WHERE o.val IS DISTINCT FROM n.val
"""
