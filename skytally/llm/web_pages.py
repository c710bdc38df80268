"""Column expressions that extract language signals from raw web pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Comments, scripts, styles and site boilerplate. An unclosed element extends to the end of the page.
_NON_CONTENT = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)"
_MARKUP = r"<[^<>]*+>|&#?\w{1,10};"
_LANG_ATTRIBUTE = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b"""
_LANG_HEADER = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})\b"""
_HOST = r"(?i)\A\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Extract the lowercased host from a URL or bare hostname, or an empty string if there is none."""
    return F.coalesce(
        F.btrim(F.lower(F.regexp_extract(url, _HOST, 1)), F.lit(".")), F.lit("")
    )


def pages_to_documents(pages: DataFrame) -> DataFrame:
    """Convert pages (`page_id`, `url`, `html`) to `doc_id`, visible `text`, declared `lang` and `source` URL."""
    text = F.regexp_replace(F.regexp_replace("html", _NON_CONTENT, " "), _MARKUP, " ")
    declared_langs = (
        F.nullif(F.regexp_extract("html", regex, 1), F.lit(""))
        for regex in (_LANG_ATTRIBUTE, _LANG_HEADER)
    )
    columns = {
        "doc_id": F.col("page_id"),
        "text": text,
        "lang": F.coalesce(*declared_langs),
        "source": F.col("url"),
    }
    return pages.select(*(column.alias(name) for name, column in columns.items()))
