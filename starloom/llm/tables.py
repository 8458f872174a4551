"""Table definitions for a text corpus."""

from starloom.sources.tables import Table

DOCUMENTS = Table(
    "corpus",
    "documents",
    "The texts, with the language and the source that they are tagged with.",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table(
    "corpus",
    "labels",
    "Judgements of some documents: 1 if of good quality, and 1 if toxic.",
    "doc_id bigint, quality int, toxic int",
)
PAGES = Table(
    "corpus", "pages", "Crawled web pages.", "page_id bigint, url string, html string"
)
