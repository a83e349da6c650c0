"""DuckDB reference queries that compute the expected result of each store job for tests."""

from gridloom.functions.sql import nan_to_null_sql, to_integer_sql
from gridloom.sources.sql import BASE_LINES
from gridloom.structure.sql import FRESH_NETWORK_EDGES, FRESH_SETS, ratio_rows_sql

RATIO_BUNDLES = f"""
SELECT param, (place - 1) // 10000 AS bundle_no, count(*)::INT AS n_entries,
       arg_min(entry, place) AS first_entry, arg_max(entry, place) AS last_entry, sum(val) AS total
FROM (SELECT *, concat_ws(',', region_code, technology, fuel, op_mode, model_year) AS entry,
             row_number() OVER (PARTITION BY param
                                ORDER BY technology, fuel, op_mode, model_year) AS place
      FROM ({ratio_rows_sql(FRESH_NETWORK_EDGES)}))
GROUP BY ALL"""

_NEW_MEMBERS = f"""
SELECT 'atlas' AS model_name, if(set_name = 'FUEL', 'COMMODITY', set_name) AS doc_name,
       row_number() OVER (PARTITION BY set_name ORDER BY entry_id, s.code) AS member_no,
       s.code, s.descr, s.color
FROM ({FRESH_SETS}) s
LEFT JOIN model_spec listed ON list_name = lower(set_name) AND listed.code = s.code
WHERE doc_name IN (SELECT doc_name FROM store_docs WHERE scenario IS NULL)"""


def _store_after_publishing(*scenarios: str) -> str:
    return f"""
WITH new_sets AS ({_NEW_MEMBERS}),
published AS (
    SELECT model_name, NULL AS scenario, doc_name, count(*) AS n_items, NULL AS total
    FROM new_sets GROUP BY model_name, doc_name
    UNION ALL SELECT 'atlas', unnest({list(scenarios)}), param, n_entries, total
    FROM ({RATIO_BUNDLES})),
kept AS (
    SELECT model_name, scenario, doc_name,
           coalesce(len(members), 0) + coalesce(len(entries), 0) AS n_items,
           list_sum([entry.v FOR entry IN entries IF NOT isnan(entry.v)]) AS total
    FROM store_docs
    WHERE model_name <> 'atlas' OR NOT CASE
        WHEN scenario IS NULL THEN doc_name IN (SELECT doc_name FROM new_sets)
        ELSE scenario IN {list(scenarios)}
             AND doc_name IN ('InputActivityRatio', 'OutputActivityRatio') END)
SELECT model_name, scenario, doc_name, count(*) AS n_docs, sum(n_items)::BIGINT AS n_items,
       sum(total) AS total
FROM (FROM kept UNION ALL FROM published WHERE 'atlas' IN (SELECT model_name FROM store_docs))
GROUP BY ALL"""


STORE_AFTER_PUBLISHING = _store_after_publishing("policy")

STORE_AFTER_PUBLISHING_TOGETHER = _store_after_publishing("policy", "drought", "trial")

STORE_AFTER_WITHDRAWAL = f"""
FROM ({STORE_AFTER_PUBLISHING}) WHERE model_name <> 'atlas' OR scenario IS DISTINCT FROM 'policy'
UNION ALL
SELECT model_name, scenario, doc_name, count(*),
       sum(coalesce(len(members), 0) + coalesce(len(entries), 0))::BIGINT,
       sum(list_sum([entry.v FOR entry IN entries IF NOT isnan(entry.v)]))
FROM store_docs WHERE model_name = 'atlas' AND scenario = 'policy' GROUP BY ALL"""

PUBLICATION_CHANGES = f"""
SELECT model_name, scenario, doc_name,
       CASE WHEN max(before) IS NULL THEN 'inserted' WHEN max(n_items) IS NULL THEN 'emptied'
            WHEN model_name = 'atlas' AND if(
                scenario IS NULL, doc_name IN (SELECT doc_name FROM ({_NEW_MEMBERS})),
                scenario = 'policy' AND doc_name IN ('InputActivityRatio', 'OutputActivityRatio'))
            THEN 'replaced' ELSE 'kept' END AS outcome,
       sum(before)::BIGINT AS old_items, max(n_items) AS new_items
FROM (SELECT model_name, scenario, doc_name,
             coalesce(len(members), 0) + coalesce(len(entries), 0) AS before
      FROM store_docs UNION ALL BY NAME FROM ({STORE_AFTER_PUBLISHING}))
GROUP BY model_name, scenario, doc_name"""

SET_DOCUMENTS_AFTER_UPSERT = f"""
WITH new_sets AS ({_NEW_MEMBERS}),
stored AS (FROM store_docs WHERE scenario IS NULL
           QUALIFY doc_id = max(doc_id) OVER (PARTITION BY model_name, doc_name))
SELECT new_sets.*, if(doc_id IS NULL, 'inserted', 'replaced') AS outcome
FROM new_sets LEFT JOIN stored USING (model_name, doc_name)
UNION ALL
SELECT model_name, doc_name, member_no, item.code, item.descr, item.color, 'kept'
FROM (SELECT *, unnest(members) AS item, generate_subscripts(members, 1) AS member_no
      FROM stored ANTI JOIN new_sets USING (model_name, doc_name))"""

_ENTRIES = f"""
SELECT model_name, scenario, doc_name, entry.c[1] AS region_code, entry.c[2] AS technology,
       entry.c[3] AS fuel, entry.c[4] AS op_mode, entry.c[5] AS model_year,
       {nan_to_null_sql("entry.v")} AS val, doc_id, place
FROM (SELECT *, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place FROM store_docs)
WHERE scenario IS NOT NULL AND entry IS NOT NULL"""

_REPLACED_ENTRIES = f"""
SELECT * FROM ({_ENTRIES})
WHERE NOT (model_name = 'atlas' AND (scenario = 'policy' AND doc_name = 'InputActivityRatio'
                                     OR scenario = 'drought' AND doc_name = 'OutputActivityRatio'))
UNION ALL
SELECT 'atlas', 'policy', param, region_code, technology, fuel, op_mode::VARCHAR,
       model_year::VARCHAR, val, 0, line_id
FROM ({BASE_LINES}) WHERE param = 'InputActivityRatio'"""

ENTRIES_AFTER_REPLACEMENT = (
    f"SELECT * EXCLUDE (doc_id, place) FROM ({_REPLACED_ENTRIES})"
)

REPLACEMENT_DIFFERENCES = f"""
WITH counted AS (
    SELECT is_old, val, struct_pack(model_name, scenario, doc_name, region_code, technology, fuel,
                                    op_mode, model_year) AS spot
    FROM (SELECT *, true AS is_old FROM ({_ENTRIES})
          UNION ALL SELECT *, false FROM ({_REPLACED_ENTRIES}))
    QUALIFY row_number() OVER (PARTITION BY is_old, spot ORDER BY doc_id DESC, place DESC) = 1)
SELECT unnest(coalesce(o.spot, n.spot)),
       CASE WHEN o.is_old IS NULL THEN 'added' WHEN n.is_old IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       o.val AS old_val, n.val AS new_val
FROM (FROM counted WHERE is_old) o FULL JOIN (FROM counted WHERE NOT is_old) n USING (spot)
WHERE outcome <> 'changed' OR o.val IS DISTINCT FROM n.val"""

EXPORTED_CHANGES = f"""
WITH touched AS (
    SELECT model_name, scenario FROM store_docs
    WHERE model_name = 'atlas' AND (scenario = 'policy' AND doc_name = 'InputActivityRatio'
                                    OR scenario = 'drought' AND doc_name = 'OutputActivityRatio')
    UNION SELECT 'atlas', 'policy' FROM base_params WHERE param = 'InputActivityRatio')
SELECT * EXCLUDE (doc_id, place)
FROM (SELECT model_name, scenario, doc_name AS param, region_code, technology, fuel,
             {to_integer_sql("e.op_mode")} AS op_mode,
             {to_integer_sql("e.model_year")} AS model_year, val, doc_id, place
      FROM ({_REPLACED_ENTRIES}) e SEMI JOIN touched USING (model_name, scenario))
WHERE region_code <> '' AND technology <> '' AND fuel <> '' AND op_mode + model_year::BIGINT NOTNULL
QUALIFY val NOTNULL AND row_number() OVER (
    PARTITION BY model_name, scenario, param, region_code, technology, fuel, op_mode, model_year
    ORDER BY doc_id DESC, place DESC) = 1"""

SCENARIO_DIFFERENCES = f"""
WITH counted AS (
    SELECT model_name, scenario, val,
           struct_pack(doc_name, region_code, technology, fuel, op_mode, model_year) AS spot
    FROM ({_ENTRIES})
    QUALIFY row_number() OVER (PARTITION BY model_name, scenario, spot
                               ORDER BY doc_id DESC, place DESC) = 1),
others AS (SELECT DISTINCT model_name, scenario FROM store_docs WHERE scenario <> 'baseline'),
expected AS (SELECT model_name, others.scenario, spot, val FROM counted JOIN others
             USING (model_name) WHERE counted.scenario = 'baseline')
SELECT model_name, scenario, unnest(coalesce(b.spot, s.spot)),
       CASE WHEN b.scenario IS NULL THEN 'added' WHEN s.scenario IS NULL THEN 'removed'
            ELSE 'changed' END AS outcome,
       b.val AS old_val, s.val AS new_val
FROM expected b FULL JOIN (FROM counted WHERE scenario <> 'baseline') s
USING (model_name, scenario, spot)
WHERE outcome <> 'changed' OR b.val IS DISTINCT FROM s.val"""

EXPORTED_SCENARIOS = f"""
SELECT * EXCLUDE (doc_id, place)
FROM (SELECT model_name, scenario, doc_name AS param, e.c[1] AS region_code, e.c[2] AS technology,
             e.c[3] AS fuel, {to_integer_sql("e.c[4]")} AS op_mode,
             {to_integer_sql("e.c[5]")} AS model_year, {nan_to_null_sql("e.v")} AS val, doc_id, place
      FROM (SELECT * EXCLUDE (members, entries), unnest(entries) AS e,
                   generate_subscripts(entries, 1) AS place
            FROM store_docs WHERE scenario IS NOT NULL))
WHERE region_code <> '' AND technology <> '' AND fuel <> '' AND op_mode + model_year::BIGINT NOTNULL
QUALIFY val NOTNULL AND row_number() OVER (
    PARTITION BY model_name, scenario, param, region_code, technology, fuel, op_mode, model_year
    ORDER BY doc_id DESC, place DESC) = 1"""

EXPORTED_TABLES = f"""
WITH parameters AS (
    SELECT DISTINCT model_name, scenario, doc_name AS param FROM store_docs WHERE scenario NOTNULL),
stored_sets AS (
    SELECT model_name, if(doc_name = 'COMMODITY', 'FUEL', doc_name) AS param,
           list_unique(flatten(list([item.code FOR item IN coalesce(members, [])]))) AS n_lines
    FROM store_docs WHERE scenario IS NULL GROUP BY 1, 2)
SELECT model_name, scenario, param AS table_name,
       'REGION,TECHNOLOGY,FUEL,MODE_OF_OPERATION,YEAR,VALUE' AS header, count(val) AS n_lines
FROM parameters LEFT JOIN ({EXPORTED_SCENARIOS}) USING (model_name, scenario, param) GROUP BY ALL
UNION ALL
SELECT model_name, scenario, param, 'VALUE', n_lines::BIGINT
FROM stored_sets JOIN (SELECT DISTINCT model_name, scenario FROM parameters) USING (model_name)
ANTI JOIN parameters USING (model_name, scenario, param)"""
