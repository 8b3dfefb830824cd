"""Table definitions for the corpus."""

from reviewlens.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
    optional=("lang", "source", "n_chars"),
)
PAGES = Table("pages", "page_id bigint, url string, html string", optional=("url",))
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
