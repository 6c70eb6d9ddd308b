"""Schemas for the input tables and the intermediate files shared between jobs."""

_ITEM_FIELDS = "type string, author string, time timestamp, title string, text string, url string, score int, dead boolean"

SITE_ITEMS = f"id bigint, {_ITEM_FIELDS}"
ITEM_REFRESHES = f"fetch_id bigint, id bigint, {_ITEM_FIELDS}, fetched_at timestamp"
URL_EXPORT = "id bigint, url string"
LOAD_RUNS = (
    "id bigint, source_table string, target_table string, last_processed_time timestamp, last_processed_id bigint, "
    "total_processed bigint, started_at timestamp, updated_at timestamp, status string"
)
POSTS = "id bigint, title string, url string, score int, time int, comments int, author string"
PREDICTION_REQUESTS = "request_id bigint, title string, author string, url string, time timestamp, received_at timestamp"
CORPUS_DOCS = "doc_id bigint, text string"
TRAINING_LOG = "log_id bigint, run_id bigint, epoch int, phase string, batch int, examples int, loss double, logged_at timestamp"
SUFFIX_RULES = "suffix string, kind string, is_private boolean"

# These three tables make up a saved score model.
WORD_VECTORS = "word string, token_index bigint, vector array<float>"
ENTITY_VECTORS = "kind string, name string, vector array<float>"
MODEL_LAYERS = "layer int, unit int, weights array<float>, bias float"

CLEAN_POSTS = f"{POSTS}, domain string"
LEDGER_ENTRIES = (
    f"{LOAD_RUNS}, batch_number bigint, source_rows bigint, written_rows bigint"
)
SCORE_COUNTS = "score int, count bigint"
WORD_COUNTS = "word string, count bigint"
VOCABULARY = f"{WORD_COUNTS}, token_index int"

# RFC 4180 CSV. These options preserve strings on a round trip, including padding, quotes, backslashes, control
# characters, and literals such as "null". An empty field is null and "" is the empty string; Spark reads both as null
# unless nullValue is overridden, so it is set to a sentinel of Unicode noncharacters.
CSV_WRITE = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ = {
    **CSV_WRITE,
    "multiLine": True,
    "nullValue": "\ufdd0\ufdd1\ufdd2",
    "enforceSchema": False,
}
