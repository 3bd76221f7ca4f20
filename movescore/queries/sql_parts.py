"""Building blocks of the DuckDB statements that the queries are tested against."""

from movescore.schemas import BUSINESS_COLUMNS, FEATURES, MOVE_CODES

_WHITESPACE_PATTERN = r"[ \t\n\r\f\v]*"
_DATE_PATTERN = rf"(?s)^{_WHITESPACE_PATTERN}(\d{{4}})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?{_WHITESPACE_PATTERN}$"

BUSINESS_SELECT_LIST = ", ".join(BUSINESS_COLUMNS)
FEATURE_KEY = ", ".join(("network", *FEATURES))
MOVE_KEY = ", ".join(("network", *MOVE_CODES))
MOVE_IS_COMPLETE = " AND ".join(
    f"{column} IS NOT NULL" for column in (*MOVE_CODES, "run_date")
)
FEATURES_ARE_FINITE = "coalesce(daystosalvage IS NOT NULL AND isfinite(distance) AND isfinite(value_of_move), false)"
EVALUABLE_SCORES = "(SELECT * FROM score_log WHERE probability BETWEEN 0 AND 1 AND isexecuted IN (0, 1))"
PREDICTION = "(probability > 0.5)::DOUBLE AS prediction"
CONFIDENT = "coalesce(probability > 0.8, false)::INT AS confident"

LATEST_CHAMPION_SCORES = """(
    SELECT rec_id, arg_max(probability, scored_at) AS probability, max(scored_at) AS scored_at
    FROM score_log WHERE model_name = 'champion' AND probability BETWEEN 0 AND 1 GROUP BY rec_id)"""

LATEST_OUTCOMES = """(
    SELECT rec_id, outcome_id, isexecuted AS outcome FROM move_outcomes WHERE isexecuted IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1)"""


def _parse_date(column: str) -> str:
    year, month, day = (
        f"nullif(regexp_extract({column}, '{_DATE_PATTERN}', {part}), '')"
        for part in (1, 2, 3)
    )
    full_day = f"nullif({year}, '0000') || '-' || coalesce({month}, '1') || '-' || coalesce({day}, '1')"
    return f"try_cast({full_day} AS DATE) AS {column}"


def prepare_table(table: str) -> str:
    """A table with typed dates and label, `raw_label`, lead time and the value of the move."""
    label = rf"try_cast(regexp_extract(isexecuted, '^{_WHITESPACE_PATTERN}([+-]?\d+){_WHITESPACE_PATTERN}$', 1) AS INT) AS isexecuted"
    return f"""(
        SELECT *, (dispatchdate - report_run_date)::INT AS time_duration_before_move,
               qtymovedinpum * movedvalue AS value_of_move
        FROM (SELECT * REPLACE ({_parse_date("report_run_date")}, {_parse_date("dispatchdate")}, {label}),
                     isexecuted AS raw_label FROM {table}))"""


def select_latest_deliveries(table: str) -> str:
    """The latest delivery of each recommendation."""
    return f"(SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY rec_id ORDER BY delivered_at DESC) = 1)"


def utc_day(column: str) -> str:
    """The UTC day of a timestamp."""
    return f"make_timestamp(epoch_us({column}))::DATE"


def normalize_code(column: str) -> str:
    """A code in its comparable form."""
    return f"nullif(upper(trim({column}, ' ')), '')"


def with_normalized_codes(rows: str) -> str:
    """Prepared rows with `run_date` and the codes of their move in comparable form."""
    codes = ", ".join(f"{normalize_code(column)} AS {column}" for column in MOVE_CODES)
    return f"(SELECT * REPLACE ({codes}), report_run_date AS run_date FROM {rows})"


def count_where(condition: str) -> str:
    """The number of rows of a group that meet a condition."""
    return f"count(*) FILTER (WHERE {condition})"


def confusion_counts(flagged: str, label: str = "isexecuted") -> str:
    """The four cells of the confusion matrix."""
    cells = {"tp": ("", 1), "fp": ("", 0), "fn": ("NOT", 1), "tn": ("NOT", 0)}
    return ", ".join(
        f"{count_where(f'{negation} ({flagged}) AND {label} = {value}')} AS {name}"
        for name, (negation, value) in cells.items()
    )


def rank_sum_auc(rows: str, keys: str) -> str:
    """Each group's ROC area by the Mann-Whitney rank sum."""
    return f"""(
        SELECT {keys}, (sum(mid_rank * isexecuted) - sum(isexecuted) * (sum(isexecuted) + 1) / 2)
                       / nullif(sum(isexecuted) * sum(1 - isexecuted), 0) AS auc_roc
        FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY probability)
                        + (count(*) OVER (PARTITION BY {keys}, probability) - 1) / 2 AS mid_rank FROM {rows})
        GROUP BY ALL)"""


def paths(rows: str) -> str:
    """Every node that each distinct scorable point passes, with its share and the step that led there."""
    feature = " ".join(f"WHEN '{name}' THEN {name}" for name in FEATURES)
    share = "node.weight_1 / (node.weight_0 + node.weight_1)"
    node_columns = "node.tree_no, node.node_id, node.split_feature, node.split_value, node.left_id, node.right_id"
    return f"""(
        WITH RECURSIVE walk AS (
            SELECT point.*, {node_columns}, {share} AS share, NULL::VARCHAR AS asked, 0::DOUBLE AS share_before
            FROM (SELECT DISTINCT {FEATURE_KEY} FROM {rows} WHERE {FEATURES_ARE_FINITE}) point
            JOIN forest_nodes node ON node.network = point.network AND node.is_root
            UNION ALL
            SELECT walk.network, {", ".join(FEATURES)}, {node_columns}, {share}, walk.split_feature, walk.share
            FROM walk JOIN forest_nodes node ON node.node_id =
                if(CASE walk.split_feature {feature} END <= walk.split_value, walk.left_id, walk.right_id)
            WHERE walk.split_feature <> 'leaf')
        SELECT * FROM walk)"""


def score_rows(rows: str, join: str = "JOIN") -> str:
    """Prepared rows with the saved forests' `probability`."""
    means = f"SELECT {FEATURE_KEY}, avg(share) AS probability FROM {paths(rows)} WHERE split_feature = 'leaf' GROUP BY ALL"
    return f"(SELECT * FROM {rows} {join} ({means}) USING ({FEATURE_KEY}))"


HISTORY = prepare_table("move_history")
DISTINCT_HISTORY = prepare_table("(SELECT DISTINCT ON (rec_id) * FROM move_history)")
DAILY = prepare_table("move_daily")
