"""Reference SQL for the queries whose result SQL can state exactly.

Each constant is a complete DuckDB query over the stored tables registered as
views under their table names (``town_returns``, ``return_lines``,
``region_registry``).  The tests run them next to the Spark jobs and compare
the rows.  They restate each rule independently of the Spark code: integers
are matched with patterns before casting, sums are taken in 128 bits and
ratios are rounded half up with exact integer arithmetic.
"""

from __future__ import annotations

from tallyclean.functions.text import WHITESPACE
from tallyclean.spec import REGION_RULES


def _trim(x: str) -> str:
    return f"trim({x}, '{WHITESPACE}')"


def _digits(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"


def _salvage(x: str) -> str:
    return f"coalesce(TRY_CAST(nullif(regexp_replace({x}, '[^0-9]', '', 'g'), '') AS BIGINT), 0)"


def _r4(a: str, b: str) -> str:
    """Half-up rounding of a / b to 4 places with exact integer arithmetic."""
    return (
        f"CASE WHEN ({b}) = 0 THEN NULL ELSE "
        f"CAST(floor((20000 * CAST({a} AS HUGEINT) + ({b})) / (2 * CAST({b} AS HUGEINT))) AS DOUBLE) / 10000 END"
    )


def _ratio(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE CAST({a} AS DOUBLE) / CAST({b} AS DOUBLE) END"


_HAND = " UNION ".join(f"SELECT '{name.replace(chr(39), chr(39) * 2)}'" for name in REGION_RULES.hand_added)
_FALLBACK = REGION_RULES.fallback

# The region list: upper-cased registry regions plus the hand-added ones.
REGION_LIST_CTE = f"""reg_list AS (
  SELECT DISTINCT upper(r.region) AS region
  FROM (SELECT unnest(result.records) AS r FROM region_registry)
  WHERE r.region IS NOT NULL
  UNION {_HAND}
)"""

def _classified_cte(repair: bool = True) -> str:
    """Trimmed, typed returns with their status; regions repaired unless ``repair`` is false."""
    region = f"coalesce(l.region, '{_FALLBACK}')" if repair else "t.tregion"
    join = "LEFT JOIN reg_list l ON t.tregion = l.region" if repair else ""
    region_missing = "" if repair else "region IS NULL OR "
    return f"""{REGION_LIST_CTE},
trimmed AS (
  SELECT row_id, {_trim('region')} AS tregion, {_trim('province')} AS province, {_trim('town')} AS town,
         electors, electors_m, voters, voters_m, votes_yes, votes_no, votes_blank, votes_invalid, votes_contested
  FROM town_returns
),
typed AS (
  SELECT t.*, {region} AS region,
         {_digits('electors')} AS e, {_digits('electors_m')} AS em, {_digits('voters')} AS v,
         {_int('voters_m')} AS vm, {_int('votes_yes')} AS y, {_int('votes_no')} AS n,
         {_int('votes_blank')} AS b, {_int('votes_invalid')} AS i, {_int('votes_contested')} AS c
  FROM trimmed t {join}
),
classified AS (
  SELECT *, CASE
    WHEN e IS NULL OR em IS NULL OR v IS NULL THEN 'dirty'
    WHEN {region_missing}province IS NULL OR town IS NULL OR vm IS NULL OR y IS NULL OR n IS NULL
         OR b IS NULL OR i IS NULL OR c IS NULL THEN 'missing'
    WHEN CAST(v AS HUGEINT) <> CAST(y AS HUGEINT) + n + b + i + c THEN 'checksum'
    WHEN v = 0 OR vm = 0 OR y = 0 OR n = 0 THEN 'zero'
    ELSE 'clean' END AS status
  FROM typed
)"""


# Trimmed, repaired and typed returns with their status under the default rules.
CLASSIFIED_CTE = _classified_cte(True)


def _report_select(keys: str, source: str, rounded: bool = True, grouping: str = "") -> str:
    r = _r4 if rounded else _ratio
    return f"""SELECT {keys},
  CAST(sum(em) AS BIGINT) AS electors_m,
  CAST(sum(e) - sum(em) AS BIGINT) AS electors_f,
  CAST(sum(e) AS BIGINT) AS electors,
  {r('sum(v)', 'sum(e)')} AS turnout,
  {r('sum(y)', 'sum(v)')} AS yes_share,
  {r('sum(n)', 'sum(v)')} AS no_share,
  {r('sum(b)', 'sum(v)')} AS blank_share,
  {r('sum(i)', 'sum(v)')} AS invalid_share,
  {r('sum(c)', 'sum(v)')} AS contested_share
FROM {source} GROUP BY {grouping or keys}"""


CLASSIFY_ROWS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, region, province, town, status FROM classified"""

CLEAN_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}, clean AS (SELECT * FROM classified WHERE status = 'clean')
{_report_select('region', 'clean')}"""

PROVINCE_SHARE_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}, clean AS (SELECT * FROM classified WHERE status = 'clean')
{_report_select('region, province', 'clean')}"""

STATUS_COUNTS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT region, status, count(*) AS rows FROM classified GROUP BY region, status"""

LOSS_RATIO_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT count(*) AS total_rows, count(*) FILTER (WHERE status = 'clean') AS clean_rows,
  CASE WHEN count(*) = 0 THEN NULL
       ELSE CAST(count(*) - count(*) FILTER (WHERE status = 'clean') AS DOUBLE) / count(*) END AS loss_ratio
FROM classified"""


def _totals(key: str) -> str:
    return f"""WITH {CLASSIFIED_CTE}
SELECT {key}, count(*) AS rows,
  CAST(sum(e) AS BIGINT) AS electors, CAST(sum(em) AS BIGINT) AS electors_m, CAST(sum(v) AS BIGINT) AS voters,
  CAST(sum(vm) AS BIGINT) AS voters_m, CAST(sum(y) AS BIGINT) AS votes_yes, CAST(sum(n) AS BIGINT) AS votes_no,
  CAST(sum(b) AS BIGINT) AS votes_blank, CAST(sum(i) AS BIGINT) AS votes_invalid,
  CAST(sum(c) AS BIGINT) AS votes_contested
FROM classified WHERE status = 'clean' GROUP BY {key}"""


REGION_TOTALS_SQL = _totals("region")
PROVINCE_TOTALS_SQL = _totals("province")

def _recovery_cte(repair: bool = True) -> str:
    """Province ratios of the clean rows, the candidates, and the rows rebuilt from them."""
    return f"""{_classified_cte(repair)},
ratios AS (
  SELECT province, {_ratio('sum(v)', 'sum(e)')} AS turnout, {_ratio('sum(vm)', 'sum(v)')} AS male_voter_ratio,
         {_ratio('sum(em)', 'sum(e)')} AS male_elector_ratio
  FROM classified WHERE status = 'clean' GROUP BY province
),
cand AS (
  SELECT row_id, region, province, town,
         {_salvage('electors')} AS e, {_salvage('electors_m')} AS em, {_salvage('voters')} AS v0,
         {_salvage('voters_m')} AS vm, {_salvage('votes_yes')} AS y, {_salvage('votes_no')} AS n,
         {_salvage('votes_blank')} AS b, {_salvage('votes_invalid')} AS i, {_salvage('votes_contested')} AS c
  FROM classified WHERE status IN ('dirty', 'zero')
),
step2 AS (
  SELECT cand.*, r.turnout, r.male_voter_ratio, r.male_elector_ratio,
         CASE WHEN v0 = 0 THEN y + n + b + i + c ELSE v0 END AS v
  FROM cand LEFT JOIN ratios r ON cand.province = r.province
  WHERE NOT (v0 = 0 AND vm = 0 AND y = 0 AND n = 0)
),
step3 AS (
  SELECT *, (vm = 0 AND v > 0) AS need_vm,
         CASE WHEN vm = 0 AND v > 0 THEN CAST(floor(v * male_voter_ratio) AS BIGINT) ELSE vm END AS vm2
  FROM step2
),
step4 AS (
  SELECT *, (e = 0 AND v > 0) AS need_e,
         CASE WHEN e = 0 AND v > 0 AND turnout <> 0 THEN CAST(floor(v / turnout) AS BIGINT) ELSE e END AS e2
  FROM step3
),
step5 AS (
  SELECT *, (em = 0 AND e2 > 0) AS need_em,
         CASE WHEN em = 0 AND e2 > 0 THEN CAST(floor(e2 * male_elector_ratio) AS BIGINT) ELSE em END AS em2
  FROM step4
),
recovered AS (
  SELECT row_id, region, province, town, e2 AS e, em2 AS em, v, vm2 AS vm, y, n, b, i, c
  FROM step5
  WHERE NOT ((need_vm AND male_voter_ratio IS NULL)
          OR (need_e AND (turnout IS NULL OR turnout = 0))
          OR (need_em AND male_elector_ratio IS NULL))
)"""


RECOVERY_CTE = _recovery_cte(True)

PROVINCE_RATIOS_SQL = f"""WITH {RECOVERY_CTE}
SELECT province, turnout, male_voter_ratio, male_elector_ratio FROM ratios"""

RECOVER_ROWS_SQL = f"""WITH {RECOVERY_CTE}
SELECT row_id, region, province, town, e AS electors, em AS electors_m, v AS voters, vm AS voters_m,
       y AS votes_yes, n AS votes_no, b AS votes_blank, i AS votes_invalid, c AS votes_contested
FROM recovered"""

_GATE = """gate AS (
  SELECT {loss} AS loss_ratio, (SELECT count(*) FROM recovered) AS recovered_rows
  FROM classified
)""".format(loss=_r4("count(*) FILTER (WHERE status <> 'clean')", "count(*)"))

RECOVERY_GATE_SQL = f"""WITH {RECOVERY_CTE}, {_GATE}
SELECT loss_ratio, recovered_rows, coalesce(loss_ratio >= 0.0001 AND recovered_rows > 0, false) AS gate_open
FROM gate"""

RECOVERED_REPORT_SQL = f"""WITH {RECOVERY_CTE}, {_GATE},
rows AS (
  SELECT region, e, em, v, vm, y, n, b, i, c FROM classified WHERE status = 'clean'
  UNION ALL
  SELECT region, e, em, v, vm, y, n, b, i, c FROM recovered
)
SELECT * FROM ({_report_select('region', 'rows')})
WHERE (SELECT coalesce(loss_ratio >= 0.0001 AND recovered_rows > 0, false) FROM gate)"""

LENIENT_REPORT_SQL = f"""WITH {REGION_LIST_CTE},
typed AS (
  SELECT coalesce(l.region, '{_FALLBACK}') AS region,
         {_int(_trim('electors'))} AS e, {_int(_trim('electors_m'))} AS em, {_int(_trim('voters'))} AS v,
         {_int(_trim('voters_m'))} AS vm, {_int(_trim('votes_yes'))} AS y, {_int(_trim('votes_no'))} AS n,
         {_int(_trim('votes_blank'))} AS b, {_int(_trim('votes_invalid'))} AS i,
         {_int(_trim('votes_contested'))} AS c
  FROM town_returns t LEFT JOIN reg_list l ON {_trim('t.region')} = l.region
),
counted AS (
  SELECT replace(replace(region, ' ', '_'), '''', '') AS region, e, em, v, vm, y, n, b, i, c FROM typed
  WHERE e IS NOT NULL AND em IS NOT NULL AND v IS NOT NULL AND vm IS NOT NULL AND y IS NOT NULL
    AND n IS NOT NULL AND b IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL
)
{_report_select('region', 'counted')}"""

_FIELD_NAMES = (
    "region", "province", "town", "electors", "electors_m", "voters", "voters_m",
    "votes_yes", "votes_no", "votes_blank", "votes_invalid", "votes_contested",
)

READ_RETURN_LINES_SQL = "SELECT line_id, " + ", ".join(
    f"{_trim(f'f[{k + 1}]')} AS {name}" for k, name in enumerate(_FIELD_NAMES)
) + """
FROM (SELECT line_id, string_split(line, ';') AS f FROM return_lines WHERE NOT contains(line, 'ELETTORI'))"""

STRICT_REPORT_SQL = f"""WITH {REGION_LIST_CTE},
lines AS ({READ_RETURN_LINES_SQL}),
nulled AS (
  SELECT nullif(region, '') AS region, nullif(province, '') AS province, nullif(town, '') AS town,
         {_digits("nullif(electors, '')")} AS e, {_digits("nullif(electors_m, '')")} AS em,
         {_digits("nullif(voters, '')")} AS v, {_int("nullif(voters_m, '')")} AS vm,
         {_int("nullif(votes_yes, '')")} AS y, {_int("nullif(votes_no, '')")} AS n,
         {_int("nullif(votes_blank, '')")} AS b, {_int("nullif(votes_invalid, '')")} AS i,
         {_int("nullif(votes_contested, '')")} AS c
  FROM lines
),
classified AS (
  SELECT nulled.*, CASE
    WHEN l.region IS NULL THEN 'unknown_region'
    WHEN town IS NULL THEN 'blank_town'
    WHEN e IS NULL OR em IS NULL OR v IS NULL THEN 'dirty'
    WHEN province IS NULL OR vm IS NULL OR y IS NULL OR n IS NULL OR b IS NULL OR i IS NULL OR c IS NULL
      THEN 'missing'
    WHEN CAST(v AS HUGEINT) <> CAST(y AS HUGEINT) + n + b + i + c THEN 'checksum'
    WHEN v = 0 OR vm = 0 OR y = 0 OR n = 0 THEN 'zero'
    ELSE 'clean' END AS status
  FROM nulled LEFT JOIN reg_list l ON nulled.region = l.region
),
clean AS (SELECT * FROM classified WHERE status = 'clean')
{_report_select('region', 'clean')}"""

REFERENCE_REGIONS_SQL = f"WITH {REGION_LIST_CTE} SELECT region FROM reg_list"

UNKNOWN_REGIONS_SQL = f"""WITH {REGION_LIST_CTE}
SELECT r AS region, count(*) AS rows
FROM (SELECT {_trim('region')} AS r FROM town_returns) t
WHERE r IS NOT NULL AND r NOT IN (SELECT region FROM reg_list)
GROUP BY r"""

MISSING_REGIONS_SQL = f"""WITH {REGION_LIST_CTE}
SELECT region FROM reg_list
WHERE region NOT IN (SELECT {_trim('region')} FROM town_returns WHERE region IS NOT NULL)"""

REPAIR_REGIONS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, region FROM classified"""

PARTITION_MAP_SQL = f"""WITH {CLASSIFIED_CTE},
pairs AS (SELECT region, province, min(row_id) AS first_row FROM classified GROUP BY region, province)
SELECT region, province, replace(replace(region, ' ', '_'), '''', '') AS topic,
       CAST(row_number() OVER (PARTITION BY region ORDER BY first_row, province) - 1 AS INTEGER) AS partition
FROM pairs"""

PROVINCES_PER_REGION_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT region, count(DISTINCT province) AS provinces FROM classified GROUP BY region"""

REGION_PROVINCES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT DISTINCT region, province FROM classified WHERE province IS NOT NULL"""

_COUNT_NAMES = _FIELD_NAMES[3:]

DESCRIBE_NUMERIC_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
  quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT {_int(c)} AS x FROM town_returns)"""
    for c in _COUNT_NAMES
)

ZERO_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, count(*) FILTER (WHERE {_int(c)} = 0) AS zeros FROM town_returns" for c in _COUNT_NAMES
)

CHECKSUM_SUMMARY_SQL = f"""WITH {CLASSIFIED_CTE},
checked AS (SELECT * FROM classified WHERE e IS NOT NULL AND em IS NOT NULL AND v IS NOT NULL
  AND vm IS NOT NULL AND y IS NOT NULL AND n IS NOT NULL AND b IS NOT NULL AND i IS NOT NULL AND c IS NOT NULL)
SELECT count(*) AS checked_rows,
  count(*) FILTER (WHERE CAST(v AS HUGEINT) = CAST(y AS HUGEINT) + n + b + i + c) AS passing_rows,
  count(*) FILTER (WHERE CAST(v AS HUGEINT) <> CAST(y AS HUGEINT) + n + b + i + c) AS failing_rows,
  count(*) FILTER (WHERE CAST(v AS HUGEINT) <> CAST(y AS HUGEINT) + n + b + i + c) = 0 AS all_pass
FROM checked"""

TYPE_CENSUS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, kind, count(*) AS cells FROM (
  SELECT CASE WHEN {c} IS NULL THEN 'null' WHEN regexp_full_match({c}, '[0-9]+') THEN 'digits' ELSE 'other' END AS kind
  FROM town_returns) GROUP BY kind"""
    for c in _COUNT_NAMES
)

DIRTY_VALUES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, {c} AS value, count(*) AS cells FROM town_returns
WHERE ({_digits(c)}) IS NULL GROUP BY {c}"""
    for c in ("electors", "electors_m", "voters")
)

NAME_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, count({c}) AS cells, CAST(min(length({c})) AS INTEGER) AS min_raw,
  CAST(max(length({c})) AS INTEGER) AS max_raw, CAST(min(length({_trim(c)})) AS INTEGER) AS min_trimmed,
  CAST(max(length({_trim(c)})) AS INTEGER) AS max_trimmed,
  count(*) FILTER (WHERE length({c}) <> length({_trim(c)})) AS padded
FROM town_returns"""
    for c in ("region", "province", "town")
)

MEASURE_SERIES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column, bucket, count(x) AS cells, min(x) AS min_value, max(x) AS max_value FROM (
  SELECT CAST(floor((row_number() OVER (ORDER BY row_id) - 1) / 1000) AS BIGINT) AS bucket, {_int(c)} AS x
  FROM town_returns) WHERE x IS NOT NULL GROUP BY bucket"""
    for c in _COUNT_NAMES
)

FLAGGED_ROWS_SQL = f"""SELECT row_id, dirty, zero FROM (
  SELECT row_id,
    ({_digits('electors')}) IS NULL OR ({_digits('electors_m')}) IS NULL OR ({_digits('voters')}) IS NULL AS dirty,
    coalesce({_int('voters')} = 0, false) OR coalesce({_int('voters_m')} = 0, false)
      OR coalesce({_int('votes_yes')} = 0, false) OR coalesce({_int('votes_no')} = 0, false) AS zero
  FROM town_returns) WHERE dirty OR zero"""

SALVAGE_DIGITS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, {_salvage('electors')} AS electors, {_salvage('electors_m')} AS electors_m,
  {_salvage('voters')} AS voters, {_salvage('voters_m')} AS voters_m, {_salvage('votes_yes')} AS votes_yes,
  {_salvage('votes_no')} AS votes_no, {_salvage('votes_blank')} AS votes_blank,
  {_salvage('votes_invalid')} AS votes_invalid, {_salvage('votes_contested')} AS votes_contested
FROM classified WHERE status IN ('dirty', 'zero')"""

_RAW = (
    "row_id, region, province, town, electors, electors_m, voters, voters_m, votes_yes, votes_no, "
    "votes_blank, votes_invalid, votes_contested"
)
_BALLOTS = ("votes_yes", "votes_no", "votes_blank", "votes_invalid", "votes_contested")


def _all_ints(cols) -> str:
    return " AND ".join(f"({_int(c)}) IS NOT NULL" for c in cols)


def _ballot_sum() -> str:
    return " + ".join(f"CAST({_int(c)} AS HUGEINT)" for c in _BALLOTS)


TRIM_NAMES_SQL = f"""SELECT row_id, {_trim('region')} AS region, {_trim('province')} AS province,
  {_trim('town')} AS town, electors, electors_m, voters, voters_m, votes_yes, votes_no, votes_blank,
  votes_invalid, votes_contested
FROM town_returns"""

CAST_COUNTS_SQL = "SELECT row_id, " + ", ".join(f"{_int(c)} AS {c}" for c in _COUNT_NAMES) + f"""
FROM town_returns
WHERE ({_digits('electors')}) IS NOT NULL AND ({_digits('electors_m')}) IS NOT NULL AND ({_digits('voters')}) IS NOT NULL"""

FILL_NULLS_SQL = "SELECT row_id, " + ", ".join(f"coalesce({_int(c)}, 0) AS {c}" for c in _COUNT_NAMES) + """
FROM town_returns"""

DROP_NULLS_SQL = f"SELECT {_RAW} FROM town_returns WHERE " + " AND ".join(
    f"{c} IS NOT NULL" for c in _RAW.split(", ")
)

NULL_ROWS_SQL = f"SELECT {_RAW} FROM town_returns WHERE electors IS NULL OR electors_m IS NULL OR voters IS NULL"

_DIRTY = f"({_digits('electors')}) IS NULL OR ({_digits('electors_m')}) IS NULL OR ({_digits('voters')}) IS NULL"

DIRTY_ROWS_SQL = f"SELECT {_RAW} FROM town_returns WHERE {_DIRTY}"

DROP_DIRTY_SQL = f"SELECT {_RAW} FROM town_returns WHERE NOT ({_DIRTY})"

CHECKSUM_VIOLATIONS_SQL = f"""SELECT row_id, {_int('voters')} AS voters, CAST({_ballot_sum()} AS BIGINT) AS ballot_sum
FROM town_returns
WHERE {_all_ints(('voters',) + _BALLOTS)} AND CAST({_int('voters')} AS HUGEINT) <> {_ballot_sum()}"""

ENFORCE_CHECKSUM_SQL = f"""SELECT {_RAW} FROM town_returns
WHERE {_all_ints(('voters',) + _BALLOTS)} AND CAST({_int('voters')} AS HUGEINT) = {_ballot_sum()}"""

DROP_ZERO_ROWS_SQL = f"SELECT {_RAW} FROM town_returns WHERE " + " AND ".join(
    f"coalesce({_int(c)} <> 0, false)" for c in ("voters", "voters_m", "votes_yes", "votes_no")
)

ALL_ZERO_BALLOTS_SQL = f"SELECT {_RAW} FROM town_returns WHERE " + " AND ".join(
    f"coalesce({_int(c)} = 0, false)" for c in ("votes_blank", "votes_invalid", "votes_contested")
)

DROP_BLANK_TOWNS_SQL = f"SELECT {_RAW} FROM town_returns WHERE length({_trim('town')}) > 0"

OUTLIER_ROWS_SQL = f"""SELECT * FROM (
  SELECT row_id, {_int('votes_no')} AS votes_no, {_int('voters_m')} AS voters_m,
    {_int('votes_contested')} AS votes_contested,
    coalesce({_int('votes_no')} > 900000, false) AS no_high,
    coalesce({_int('voters_m')} < 10, false) AS voters_m_low,
    coalesce({_int('votes_contested')} > 15, false) AS contested_high
  FROM town_returns)
WHERE no_high OR voters_m_low OR contested_high"""

KEEP_KNOWN_REGIONS_SQL = f"""WITH {REGION_LIST_CTE}
SELECT {_RAW} FROM town_returns WHERE {_trim('region')} IN (SELECT region FROM reg_list)"""

SELF_LISTED_REGIONS_SQL = f"""SELECT DISTINCT {_trim('region')} AS region FROM town_returns
WHERE region IS NOT NULL AND NOT contains({_trim('region')}, '{REGION_RULES.misspelling}')"""

LOOKUP_TOWN_SQL = f"""WITH first_town AS (
  SELECT town FROM town_returns WHERE town IS NOT NULL ORDER BY row_id LIMIT 1
)
SELECT {_RAW} FROM town_returns WHERE {_trim('town')} = (SELECT {_trim('town')} FROM first_town)"""

PREVIEW_ROWS_SQL = f"SELECT {_RAW} FROM town_returns ORDER BY row_id LIMIT 20 OFFSET 0"

QUARANTINE_ROWS_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT t.row_id, t.region, t.province, t.town, t.electors, t.electors_m, t.voters, t.voters_m, t.votes_yes,
  t.votes_no, t.votes_blank, t.votes_invalid, t.votes_contested, c.status AS reason
FROM town_returns t JOIN classified c ON t.row_id = c.row_id
WHERE c.status <> 'clean'"""

RECOVERY_CANDIDATES_SQL = f"""WITH {CLASSIFIED_CTE}
SELECT row_id, status, region, province, town, electors, electors_m, voters, voters_m, votes_yes, votes_no,
  votes_blank, votes_invalid, votes_contested
FROM classified WHERE status IN ('dirty', 'zero')"""

UNRECOVERABLE_ROWS_SQL = f"""WITH {RECOVERY_CTE}
SELECT row_id FROM cand WHERE v0 = 0 AND vm = 0 AND y = 0 AND n = 0"""

REBUILD_VOTERS_SQL = f"""WITH {RECOVERY_CTE}
SELECT row_id, CASE WHEN v0 > 0 THEN v0 ELSE y + n + b + i + c END AS voters, v0 = 0 AS rebuilt
FROM cand WHERE NOT (v0 = 0 AND vm = 0 AND y = 0 AND n = 0)"""

ATTACH_PROVINCE_RATIOS_SQL = f"""WITH {RECOVERY_CTE}
SELECT cand.row_id, cand.province, r.turnout, r.male_voter_ratio, r.male_elector_ratio
FROM cand LEFT JOIN ratios r ON cand.province = r.province"""

IMPUTE_BY_RATIO_SQL = f"""WITH {RECOVERY_CTE}
SELECT cand.row_id,
  CASE WHEN r.turnout = 0 THEN NULL ELSE CAST(floor(v0 / r.turnout) AS BIGINT) END AS electors_est,
  CAST(floor(e * r.male_elector_ratio) AS BIGINT) AS electors_m_est,
  CAST(floor(e * r.turnout) AS BIGINT) AS voters_est,
  CAST(floor(v0 * r.male_voter_ratio) AS BIGINT) AS voters_m_est
FROM cand LEFT JOIN ratios r ON cand.province = r.province"""

_EXPLORE = _recovery_cte(False)

EXPLORE_REPORTS_SQL = f"""WITH {_EXPLORE},
clean AS (SELECT region, e, em, v, vm, y, n, b, i, c FROM classified WHERE status = 'clean'),
both_rows AS (SELECT * FROM clean UNION ALL SELECT region, e, em, v, vm, y, n, b, i, c FROM recovered)
SELECT 'clean' AS report, * FROM ({_report_select('region', 'clean', rounded=False)})
UNION ALL
SELECT 'recovered' AS report, * FROM ({_report_select('region', 'both_rows', rounded=False)})"""

_NAME_COLS = ("region", "province", "town")

DESCRIBE_TEXT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column,
  (SELECT count({c}) FROM town_returns) AS count,
  (SELECT count(DISTINCT {c}) FROM town_returns) AS distinct,
  (SELECT value FROM (SELECT {c} AS value, count(*) AS f FROM town_returns WHERE {c} IS NOT NULL GROUP BY {c})
     ORDER BY f DESC, value LIMIT 1) AS top,
  (SELECT max(f) FROM (SELECT count(*) AS f FROM town_returns WHERE {c} IS NOT NULL GROUP BY {c})) AS freq"""
    for c in _NAME_COLS
)

COLUMN_INFO_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column, '{'bigint' if c == 'row_id' else 'string'}' AS data_type, "
    f"CAST({k + 1} AS INTEGER) AS position, count({c}) AS non_null FROM town_returns"
    for k, c in enumerate(_RAW.split(", "))
)

DESCRIBE_CONTESTED_SQL = "\nUNION ALL\n".join(
    f"""SELECT grp, '{c}' AS column, count(x) AS count, avg(x) AS mean, stddev_samp(x) AS std,
  min(x) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50,
  quantile_cont(x, 0.75) AS q75, max(x) AS max
FROM (SELECT CASE WHEN {_int('votes_contested')} > 0 THEN 'contested' ELSE 'none' END AS grp, {_int(c)} AS x
      FROM town_returns WHERE ({_int('votes_contested')}) IS NOT NULL)
GROUP BY grp"""
    for c in _COUNT_NAMES
)

_NULL_SAFE_CELLS = " AND ".join(f"t.{c} IS NOT DISTINCT FROM g.{c}" for c in _FIELD_NAMES)

REPEATED_RETURNS_SQL = f"""WITH g AS (
  SELECT {", ".join(_FIELD_NAMES)}, min(row_id) AS first_row_id, count(*) AS copies
  FROM town_returns GROUP BY ALL HAVING count(*) > 1
)
SELECT t.row_id, g.first_row_id, g.copies
FROM town_returns t JOIN g ON {_NULL_SAFE_CELLS}
WHERE t.row_id <> g.first_row_id"""

RETRIED_MESSAGES_SQL = """WITH g AS (
  SELECT topic, "partition", value, min("offset") AS first_offset
  FROM vote_messages GROUP BY topic, "partition", value HAVING count(*) > 1
)
SELECT m.topic, m."partition", m."offset", g.first_offset
FROM vote_messages m JOIN g ON m.topic IS NOT DISTINCT FROM g.topic
  AND m."partition" IS NOT DISTINCT FROM g."partition" AND m.value IS NOT DISTINCT FROM g.value
WHERE m."offset" <> g.first_offset"""

PROVINCE_REGION_CONFLICTS_SQL = f"""WITH {CLASSIFIED_CTE},
pairs AS (SELECT province, region, count(*) AS n FROM classified WHERE province IS NOT NULL GROUP BY province, region)
SELECT province, list_sort(list(region)) AS regions, sum(n) AS rows
FROM pairs GROUP BY province HAVING count(*) > 1"""

EARLY_MESSAGES_SQL = """SELECT topic, "partition", "offset", "timestamp", prior_max,
  (epoch_us(prior_max) - epoch_us("timestamp")) / 1e6 AS lag_seconds
FROM (
  SELECT topic, "partition", "offset", "timestamp",
    max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
  FROM vote_messages)
WHERE "timestamp" < prior_max"""

PROVINCE_RECOVERED_REPORT_SQL = f"""WITH {RECOVERY_CTE},
rows AS (
  SELECT region, province, e, em, v, vm, y, n, b, i, c FROM classified WHERE status = 'clean'
  UNION ALL
  SELECT region, province, e, em, v, vm, y, n, b, i, c FROM recovered
)
{_report_select('region, province', 'rows')}"""

# Query name -> reference SQL.
_LEVEL = "CASE GROUPING_ID(region, province, town) WHEN 0 THEN 'town' WHEN 1 THEN 'province' WHEN 3 THEN 'region' ELSE 'country' END"
ROLLUP_REPORT_SQL = f"""WITH {CLASSIFIED_CTE}, clean AS (SELECT * FROM classified WHERE status = 'clean')
{_report_select(_LEVEL + ' AS level, region, province, town', 'clean', grouping='ROLLUP (region, province, town)')}
HAVING count(*) > 0"""

FILE_DIFFERENCES_SQL = """WITH lines AS (
  SELECT file_name, 1 AS delivery, line FROM return_lines
  UNION ALL SELECT file_name, delivery, line FROM resent_lines
),
latest AS (SELECT file_name, max(delivery) AS latest FROM resent_lines GROUP BY file_name),
plain AS (
  SELECT file_name, delivery, latest, regexp_replace(regexp_replace(line, '^\ufeff', ''), '\r$', '') AS line
  FROM lines JOIN latest USING (file_name)
)
SELECT file_name, line, count(*) FILTER (delivery = 1) AS old_copies, count(*) FILTER (delivery = latest) AS new_copies
FROM plain GROUP BY file_name, line HAVING old_copies <> new_copies"""

_RECEIVED_CTE = """first_receipts AS (
  SELECT topic, partition, "offset", min(received_at) AS got, count(*) AS n FROM message_receipts GROUP BY ALL
),
log AS (SELECT m.topic, m.partition, m."offset", m.timestamp, r.got, r.n FROM vote_messages m LEFT JOIN first_receipts r
  ON m.topic = r.topic AND m.partition = r.partition AND m."offset" = r."offset")"""

DELIVERY_AUDIT_SQL = f"""WITH {_RECEIVED_CTE},
counted AS (
  SELECT topic, partition, count(*) AS messages, count(got) AS received, count(*) - count(got) AS missed,
    CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated, 0 AS unknown,
    median(epoch_us(got) - epoch_us(timestamp)) / 1e6 AS median_delay, max(epoch_us(got) - epoch_us(timestamp)) / 1e6 AS max_delay
  FROM log GROUP BY topic, partition
),
strangers AS (
  SELECT topic, partition, count(*) AS unknown FROM message_receipts r
  WHERE NOT EXISTS (SELECT 1 FROM vote_messages m WHERE m.topic = r.topic AND m.partition = r.partition AND m."offset" = r."offset")
  GROUP BY topic, partition
)
SELECT topic, partition, coalesce(messages, 0), coalesce(received, 0), coalesce(missed, 0), coalesce(repeated, 0),
  coalesce(s.unknown, 0), median_delay, max_delay
FROM counted c FULL JOIN strangers s USING (topic, partition)"""

OFFSET_GAPS_SQL = f"""WITH {_RECEIVED_CTE},
numbered AS (
  SELECT *, count(got) OVER (PARTITION BY topic, partition ORDER BY "offset") AS received FROM log
)
SELECT topic, partition, min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS messages
FROM numbered WHERE got IS NULL GROUP BY topic, partition, received"""

STANDING_AT_DEADLINES_SQL = """WITH ends AS (SELECT date_trunc('hour', min(timestamp)) AS a, date_trunc('hour', max(timestamp)) AS b FROM vote_messages),
deadlines AS (SELECT unnest(generate_series(a + INTERVAL 1 HOUR, b + INTERVAL 1 HOUR, INTERVAL 1 HOUR)) AS deadline FROM ends)
SELECT p.topic, p.partition, d.deadline,
  arg_max(m."offset", (m.timestamp, m."offset")) AS "offset", max(m.timestamp) AS sent_at
FROM (SELECT DISTINCT topic, partition FROM vote_messages) p CROSS JOIN deadlines d
LEFT JOIN vote_messages m ON m.topic = p.topic AND m.partition = p.partition AND m.timestamp < d.deadline
GROUP BY p.topic, p.partition, d.deadline"""

REPORTING_SESSIONS_SQL = """WITH marked AS (
  SELECT topic, partition, timestamp,
    coalesce(timestamp - lag(timestamp) OVER w >= INTERVAL 5 MINUTE, FALSE) AS new
  FROM vote_messages WINDOW w AS (PARTITION BY topic, partition ORDER BY timestamp)
),
numbered AS (
  SELECT *, sum(new::INT) OVER (PARTITION BY topic, partition ORDER BY timestamp ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT topic, partition, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS messages
FROM numbered GROUP BY topic, partition, session"""

REFERENCE_SQL = {
    "classify_rows": CLASSIFY_ROWS_SQL,
    "clean_report": CLEAN_REPORT_SQL,
    "write_report_csv": CLEAN_REPORT_SQL,
    "province_share_report": PROVINCE_SHARE_REPORT_SQL,
    "status_counts": STATUS_COUNTS_SQL,
    "loss_ratio": LOSS_RATIO_SQL,
    "region_totals": REGION_TOTALS_SQL,
    "province_totals": PROVINCE_TOTALS_SQL,
    "province_ratios": PROVINCE_RATIOS_SQL,
    "recover_rows": RECOVER_ROWS_SQL,
    "recovery_gate": RECOVERY_GATE_SQL,
    "recovered_report": RECOVERED_REPORT_SQL,
    "lenient_report": LENIENT_REPORT_SQL,
    "read_return_lines": READ_RETURN_LINES_SQL,
    "strict_report": STRICT_REPORT_SQL,
    "write_report_parts": STRICT_REPORT_SQL,
    "reference_regions": REFERENCE_REGIONS_SQL,
    "unknown_regions": UNKNOWN_REGIONS_SQL,
    "missing_regions": MISSING_REGIONS_SQL,
    "repair_regions": REPAIR_REGIONS_SQL,
    "partition_map": PARTITION_MAP_SQL,
    "provinces_per_region": PROVINCES_PER_REGION_SQL,
    "region_provinces": REGION_PROVINCES_SQL,
    "describe_numeric": DESCRIBE_NUMERIC_SQL,
    "zero_counts": ZERO_COUNTS_SQL,
    "checksum_summary": CHECKSUM_SUMMARY_SQL,
    "type_census": TYPE_CENSUS_SQL,
    "dirty_values": DIRTY_VALUES_SQL,
    "name_length_profile": NAME_LENGTH_PROFILE_SQL,
    "measure_series": MEASURE_SERIES_SQL,
    "flagged_rows": FLAGGED_ROWS_SQL,
    "salvage_digits": SALVAGE_DIGITS_SQL,
    "trim_names": TRIM_NAMES_SQL,
    "cast_counts": CAST_COUNTS_SQL,
    "fill_nulls": FILL_NULLS_SQL,
    "drop_nulls": DROP_NULLS_SQL,
    "null_rows": NULL_ROWS_SQL,
    "dirty_rows": DIRTY_ROWS_SQL,
    "drop_dirty": DROP_DIRTY_SQL,
    "checksum_violations": CHECKSUM_VIOLATIONS_SQL,
    "enforce_checksum": ENFORCE_CHECKSUM_SQL,
    "drop_zero_rows": DROP_ZERO_ROWS_SQL,
    "all_zero_ballots": ALL_ZERO_BALLOTS_SQL,
    "drop_blank_towns": DROP_BLANK_TOWNS_SQL,
    "outlier_rows": OUTLIER_ROWS_SQL,
    "keep_known_regions": KEEP_KNOWN_REGIONS_SQL,
    "self_listed_regions": SELF_LISTED_REGIONS_SQL,
    "lookup_town": LOOKUP_TOWN_SQL,
    "preview_rows": PREVIEW_ROWS_SQL,
    "quarantine_rows": QUARANTINE_ROWS_SQL,
    "recovery_candidates": RECOVERY_CANDIDATES_SQL,
    "unrecoverable_rows": UNRECOVERABLE_ROWS_SQL,
    "rebuild_voters": REBUILD_VOTERS_SQL,
    "attach_province_ratios": ATTACH_PROVINCE_RATIOS_SQL,
    "impute_by_ratio": IMPUTE_BY_RATIO_SQL,
    "explore_reports": EXPLORE_REPORTS_SQL,
    "describe_text": DESCRIBE_TEXT_SQL,
    "column_info": COLUMN_INFO_SQL,
    "describe_contested": DESCRIBE_CONTESTED_SQL,
    "repeated_returns": REPEATED_RETURNS_SQL,
    "retried_messages": RETRIED_MESSAGES_SQL,
    "province_region_conflicts": PROVINCE_REGION_CONFLICTS_SQL,
    "early_messages": EARLY_MESSAGES_SQL,
    "province_recovered_report": PROVINCE_RECOVERED_REPORT_SQL,
    "rollup_report": ROLLUP_REPORT_SQL,
    "file_differences": FILE_DIFFERENCES_SQL,
    "delivery_audit": DELIVERY_AUDIT_SQL,
    "offset_gaps": OFFSET_GAPS_SQL,
    "standing_at_deadlines": STANDING_AT_DEADLINES_SQL,
    "reporting_sessions": REPORTING_SESSIONS_SQL,
}
