"""Column expressions used by the operators; all run inside the JVM."""

from replyscope.functions.columns import (
    decimal_text,
    guarded_ratio,
    id_num,
    is_blank,
    post_url,
    reply_count_from_html,
    scrape_stamp,
    search_string,
    selector,
    status_num,
    time_parts,
    utc_text,
    utc_wall_clock,
)

__all__ = [
    "decimal_text",
    "guarded_ratio",
    "id_num",
    "is_blank",
    "post_url",
    "reply_count_from_html",
    "scrape_stamp",
    "search_string",
    "selector",
    "status_num",
    "time_parts",
    "utc_text",
    "utc_wall_clock",
]
