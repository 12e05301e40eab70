"""The corpus tables and their declared schemas."""

from topicyard.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
)
LABELS = Table("labels", "doc_id BIGINT, quality INT, toxic INT")
BENCHMARK = Table("benchmark", "item_id BIGINT, text STRING")
CONVERSATIONS = Table(
    "conversations", "conv_id BIGINT, turn BIGINT, role STRING, text STRING"
)
PAGES = Table("pages", "page_id BIGINT, url STRING, html STRING")
