"""URL filtering that follows redirects and canonical links."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsense.llm.components import connected_components
from revsense.llm.corpus import ascii_lower, read_corpus
from revsense.session import materialize, work_dir

#: (verdict, host, path): a rule holds for the host, its subdomains and every path that starts with the rule's.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

#: Query parameters that only track visits: sites redirect to the address without them.
TRACKING = r"(?:utm_[a-z]+|ref|fbclid|gclid|sessionid)=[^&]*"
_CANONICAL = r"""(?is)<link\b[^>]*\brel\s*=\s*["']?canonical["']?[^>]*>"""
_REFRESH = r"""(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh["']?[^>]*>"""
_HREF = r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""
_TARGET = r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    return F.coalesce(ascii_lower(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``{rule, verdict}``, or null; between equal rules allow wins."""
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule_host, rule_path in reversed(ordered):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"),
                                      F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """Host, path and query: what a server sees of a URL."""
    rest = F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^#]*)", 1)
    return F.nullif(F.concat(url_host(url), rest), F.lit(""))


def link_address(page: Column, link: Column) -> Column:
    """The address that a link on a page leads to; null for an empty link and for other schemes such as ``mailto:``."""
    host, path = url_host(page), url_path(page)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"^/?(.*/)?", 1))
    joined = (F.when(link.startswith("/"), link).when(link.startswith("?"), F.concat(path, link))
              .when(link.startswith("#"), path).otherwise(F.concat(folder, link)))
    joined = F.regexp_replace(joined, "#.*", "")
    steps = F.split(F.regexp_extract(joined, r"^[^?]*", 0), "/")
    # ".." leaves the folder before it, but not the host.
    walked = F.aggregate(steps, F.array().cast("array<string>"), lambda done, step: F.when(step == ".", done)
                         .when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).otherwise(F.concat(done, F.array(step))))
    joined = F.when(joined.rlike(r"(?:^|/)\.\.?(?:/|\?|$)"), F.concat(F.array_join(walked, "/"), F.regexp_extract(joined, r"\?.*", 0))).otherwise(joined)
    return (F.when(F.instr(link, "://") > 0, address(link)).when(link.startswith("//"), address(F.concat(F.lit("https:"), link)))
            .when((link != "") & (host != "") & ~link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.concat(host, joined)))


def settled_address(place: Column) -> Column:
    """Where sites redirect an address: no www. or m., tracking, ``.html``, index page or last slash."""
    steps = [(r"^(?:www|m|mobile|amp)\.(?=[^/?]*\.)", ""), (rf"(?<=[?&]){TRACKING}&?", ""), (r"[?&]+$", ""),
             (r"/index(?=\?|$)|(?:/index)?\.html?(?=\?|$)", ""), (r"/+(?=\?|$)", "")]
    return reduce(lambda out, step: F.regexp_replace(out, *step), steps, place)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]] = RULES,
                redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page URL by rules and by what is known of its aliases.

    ``pages`` needs ``page_id`` and ``url``; with a column ``html``, its
    canonical link and its refresh target are edges too, and ``redirects``
    may add known redirects as ``(from_url, to_url)``. A URL with a rule of
    its own takes that rule's verdict. Any other shares the fate of its
    redirect-equivalent addresses: allowed if a rule allows one of them,
    else blocked if a rule blocks one, else allowed. Rows are kept one for
    one; a null URL, or one without ``://``, has an empty host and path, no
    alias and is allowed unless a rule fits.

    Returns page_id, host, path, rule, verdict and component (the smallest
    address of its aliases, null without one).
    """
    spark = pages.sparkSession
    url = F.col("url")
    here = F.col("here")
    links = []
    if "html" in pages.columns:
        links = [F.regexp_extract(F.regexp_extract("html", _CANONICAL, 0), _HREF, 1),
                 F.regexp_extract(F.regexp_extract("html", _REFRESH, 0), _TARGET, 1)]
    absolute = [link_address(url, x) for x in links]
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"),
                          address(url).alias("here"), F.array(*absolute).cast("array<string>").alias("links"))
    judged = materialize(judged, work_dir(spark, "page-addresses"))

    edges = judged.select(here.alias("a"), F.explode("links").alias("b"))
    if redirects is not None:
        edges = edges.union(redirects.select(address(F.col("from_url")), address(F.col("to_url"))))
    edges = edges.where("a is not null and b is not null")
    places = judged.select("here").union(edges.select("a")).union(edges.select("b")).where("here is not null").distinct()
    edges = edges.union(places.select(here, settled_address(here)))

    places = connected_components(edges)
    node = F.concat(F.lit("://"), F.col("node"))
    found = match_rule(url_host(node), url_path(node), rules)["verdict"]
    fates = (places.groupBy("component")
             .agg(F.max(found == "allow").alias("allowed"), F.max(found == "block").alias("blocked"))
             .select("component", F.when(F.col("allowed"), "allow").when(F.col("blocked"), "block").alias("fate")))
    aliases = places.join(fates, "component").select(F.col("node").alias("here"), "component", "fate")
    own = match_rule(F.col("host"), F.col("path"), rules)
    return (judged.join(aliases, "here", "left").withColumn("own", own)
            .select("page_id", "host", "path", F.col("own.rule").alias("rule"),
                    F.coalesce("own.verdict", "fate", F.lit("allow")).alias("verdict"), "component"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL, its aliases and the standing rules."""
    return filter_urls(read_corpus(spark, tables_dir, "pages"))
