"""Declared schemas of the landed and stored tables.

Every reader uses these instead of schema inference, so a malformed or
partially written file fails loudly instead of silently changing types.
"""

FEEDS = "feed_id bigint, feed_group string, feed_url string"

FEED_POLLS = (
    "poll_id bigint, feed_id bigint, feed_url string, fetched_at timestamp, "
    "landed_at timestamp, status_code int, latency_ms bigint, error string, body string"
)

ARTICLE_PAGES = (
    "fetch_id bigint, url string, attempt int, fetched_at timestamp, "
    "status_code int, html string, error string"
)

# The stored article table as it sits on disk: publication time is text.
ARTICLES_STORED = (
    "id bigint, source string, title string, url string, authors string, "
    "published_at string, text string, sentiment double, entities string, "
    "topics string, created_at timestamp, content string"
)

ARTICLE_COLUMNS = [
    "id", "source", "title", "url", "authors", "published_at", "text",
    "sentiment", "entities", "topics", "created_at", "content",
]

ARCHIVE_ARTICLES = "archive_id bigint, source string, title string, body string, published_at timestamp"

LEXICON = "term string, kind string, weight double"
GAZETTEER = "name string, label string"
TOPIC_KEYWORDS = "topic string, keyword string"
RELEVANCE_TERMS = "vocab string, term string"

TABLE_SCHEMAS = {
    "feeds": FEEDS,
    "feed_polls": FEED_POLLS,
    "article_pages": ARTICLE_PAGES,
    "articles": ARTICLES_STORED,
    "archive_articles": ARCHIVE_ARTICLES,
    "lexicon": LEXICON,
    "gazetteer": GAZETTEER,
    "topic_keywords": TOPIC_KEYWORDS,
    "relevance_terms": RELEVANCE_TERMS,
}
