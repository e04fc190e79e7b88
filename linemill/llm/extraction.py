"""Extracting the article from web pages, by a wrapper inferred from all pages of their host.

Each task aligns the pages it reads into one wrapper per host. Only those wrappers are shuffled, and
they are aligned in two steps, so a host with most of the pages burdens no task. A second pass
matches every page against its host's wrapper.

A host whose wrapper grows too large is aligned anew, after counting what its pages share: rare ids
are dropped and rare elements are folded into groups. It thus keeps its template, and each page
supplies its own rare elements again when it is read.

A null page is empty. A page has a wrapper of its own if its address is null or has no host, or if
it shares no slot with its host's wrapper. Every row gives one result row, repeated rows too.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    length,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    sort_array,
    to_json,
    xxhash64,
)

from linemill.llm.arrays import as_list
from linemill.llm.folding import folded, names_of, paths_of
from linemill.llm.html_tokens import Element, parse_page
from linemill.llm.main_text import ArticleReader
from linemill.llm.tables import stage
from linemill.llm.tasks import Batches, in_portions, map_batches
from linemill.llm.wrappers import Wrapper
from linemill.operators.joins import balanced_join
from linemill.operators.ranking import top_rows
from linemill.storage.scratch import Sized, combined

# A host whose wrapper would need more nodes than this has its rarer elements folded.
LARGEST_WRAPPER = 2000
# Text counts as part of a template once so many different pages, and half of all, agree on it.
WITNESSES = 3
NODES_PER_TASK = 50_000
MERGE_SALTS = 32
SITE_SCHEMA = pa.schema(
    dict.fromkeys(("host", "wrapper", "names"), pa.string())
    | {"witnesses": pa.list_(pa.int64())}
)
SITE_COLUMNS = "host string, wrapper string, names string, witnesses array<long>"


def extract_articles(pages: DataFrame) -> DataFrame:
    """`page_id`, `url`, the article's `text` and its `n_chars`, for every row of `pages`.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by line feeds. A page without an article has an empty text.
    """

    def extract(batches: Batches) -> Batches:
        wrapper_of = lru_cache(64)(Wrapper.from_json)
        reader_of = lru_cache(64)(lambda wrapper: ArticleReader(wrapper_of(wrapper)))

        def article(source: str | None, wrapper: str | None, names: str | None) -> str:
            page = parse_page(source or "", _listed(names))
            if names:
                if wrapper_of(wrapper).shares_slot(own := _own_wrapper(page)):
                    return reader_of(wrapper).including(own).read(page)
                return article(source, None, None)
            return (
                reader_of(wrapper) if wrapper else ArticleReader(_own_wrapper(page))
            ).read(page)

        for batch in in_portions(batches, "html", "wrapper", "names"):
            texts = [article(*row) for row in _rows(batch, "html", "wrapper", "names")]
            yield batch.select(["page_id", "url"]).append_column(
                "text", pa.array(texts)
            )

    hosted = pages.select("page_id", "url", "html", _host())
    wrapped = balanced_join(hosted, infer_wrappers(pages), ["host"], "left")
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    articles = map_batches(wrapped, extract, schema)
    return articles.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame) -> Sized:
    """`host` and its `wrapper` as JSON, for the hosts with several pages.

    Where rare elements were folded, `names` lists the names to parse the host's pages with.
    """
    unlisted = dict.fromkeys(("names", "paths"), lit(None).cast("string"))
    hosted = (
        pages.select(_host(), "html")
        .filter(col("host").isNotNull())
        .withColumns(unlisted)
    )
    is_large = col("wrapper").isNull()
    sites = stage(_aligned_hosts(hosted), large=count_if(is_large))
    if not sites.metrics["large"]:
        return sites

    hosted = balanced_join(
        hosted, stage(sites.df.filter(is_large).select("host")), ["host"]
    )
    for column, keys_of in (("names", names_of), ("paths", paths_of)):
        shared = stage(_most_shared(hosted, keys_of).toDF("host", column))
        hosted = balanced_join(hosted.drop(column), shared, ["host"])
    return combined(
        [sites.part(sites.df.filter(~is_large)), stage(_aligned_hosts(hosted))]
    )


def _most_shared(
    hosted: DataFrame, keys_of: Callable[[Element], Iterable[str]]
) -> DataFrame:
    """Per `host`, a JSON list of the commonest keys among those that different pages have."""

    def list_keys(batches: Batches) -> Batches:
        for batch in in_portions(batches, "html", "names"):
            pages = _rows(batch, "html", "names")
            keys = [
                list({*keys_of(parse_page(source, _listed(names)))})
                for source, names in pages
            ]
            yield batch.select(["host", "witness"]).append_column(
                "keys", pa.array(keys)
            )

    pages = hosted.select("host", "html", "names", xxhash64("html").alias("witness"))
    schema = "host string, witness long, keys array<string>"
    listed = map_batches(pages.dropna(subset="html"), list_keys, schema)
    per_key = listed.withColumn("key", explode("keys")).groupBy("host", "key")
    is_shared = F.min("witness") < F.max("witness")
    shared = per_key.agg(count("*").alias("pages"), is_shared.alias("shared")).filter(
        "shared"
    )
    commonest = top_rows(shared, ["host"], [desc("pages"), "key"], LARGEST_WRAPPER)
    return commonest.groupBy("host").agg(to_json(sort_array(collect_list("key"))))


def _aligned_hosts(hosted: DataFrame) -> DataFrame:
    """`host`, `wrapper` and `names`. The wrapper is null if the host's pages need folding."""
    per_task = map_batches(hosted, _align_pages, SITE_COLUMNS)
    salt = pmod(xxhash64("wrapper"), lit(MERGE_SALTS))
    salted = per_task.repartition("host", salt).sortWithinPartitions("host")
    partial = map_batches(salted, _align_wrappers, SITE_COLUMNS)

    def finish(batches: Batches) -> Batches:
        for batch in _align_wrappers(batches):
            sites = map(_Site.from_row, batch.to_pylist())
            shared = (
                site for site in sites if not site.wrapper or site.wrapper.pages > 1
            )
            yield pa.RecordBatch.from_pylist(
                [site.settled().row() for site in shared], SITE_SCHEMA
            )

    together = partial.repartition("host").sortWithinPartitions("host")
    return map_batches(together, finish, SITE_COLUMNS).drop("witnesses")


@dataclass
class _Site:
    """A host's wrapper, or None if its pages need folding first, and hashes of different pages."""

    host: str
    wrapper: Wrapper | None
    witnesses: list[int]
    names: str | None = None

    def __post_init__(self) -> None:
        self._measure()

    @staticmethod
    def from_row(row: dict) -> "_Site":
        wrapper = row["wrapper"] and Wrapper.from_json(row["wrapper"])
        return _Site(row["host"], wrapper, row["witnesses"], row["names"])

    def row(self) -> dict:
        wrapper = self.wrapper and self.wrapper.to_json()
        return dict(
            host=self.host, wrapper=wrapper, names=self.names, witnesses=self.witnesses
        )

    def absorb(self, other: "_Site") -> None:
        self.witnesses = sorted({*self.witnesses, *other.witnesses})[:WITNESSES]
        if self.wrapper and other.wrapper:
            self.wrapper.align(other.wrapper)
        else:
            self.wrapper = None
        self._measure()

    def settled(self) -> "_Site":
        """Forget the fixed texts that too few pages vouch for."""
        if not self.wrapper:
            return self
        needed = max(WITNESSES, self.wrapper.pages / 2)
        for node in self.wrapper.nodes():
            if len(self.witnesses) < WITNESSES or node.pages < needed:
                node.fixed = set()
        return self

    def _measure(self) -> None:
        nodes = list(self.wrapper.nodes()) if self.wrapper else []
        if len(nodes) > LARGEST_WRAPPER and self.names is None:
            self.wrapper, nodes = None, []
        self.size = 1 + sum(1 + len(node.fixed) for node in nodes)


def _host() -> Column:
    pattern = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]+)"
    return nullif(lower(regexp_extract("url", pattern, 1)), lit("")).alias("host")


def _rows(batch: pa.RecordBatch, *columns: str) -> Iterable[tuple]:
    return zip(*(as_list(batch[name]) for name in columns))


@lru_cache(64)
def _listed(source: str | None) -> frozenset[str] | None:
    return None if source is None else frozenset(json.loads(source))


def _own_wrapper(page) -> Wrapper:
    wrapper = Wrapper.of_page(page)
    for node in wrapper.nodes():
        node.fixed = set()
    return wrapper


def _align_pages(batches: Batches) -> Batches:
    def sites() -> Iterable[_Site]:
        for batch in in_portions(batches, "html", "names", "paths"):
            for host, source, names, paths in _rows(
                batch, "host", "html", "names", "paths"
            ):
                if (page := parse_page(source or "", _listed(names))).children:
                    page = folded(page, _listed(paths)) if paths else page
                    witness = xxhash.xxh32_intdigest(source.encode())
                    yield _Site(host, Wrapper.of_page(page), [witness], names)

    return _combined(sites())


def _align_wrappers(batches: Batches) -> Batches:
    portions = in_portions(batches, "wrapper")
    return _combined(
        _Site.from_row(row) for batch in portions for row in batch.to_pylist()
    )


def _combined(sites: Iterable[_Site]) -> Batches:
    """Align sites of the same host in bounded memory. Consecutive ones always become one row."""
    held: dict[str, _Site] = {}
    size = 0
    for site in sites:
        if known := held.get(site.host):
            size -= known.size
            known.absorb(site)
            site = held.pop(site.host)
        if size > NODES_PER_TASK:
            yield pa.RecordBatch.from_pylist(
                [own.row() for own in held.values()], SITE_SCHEMA
            )
            held, size = {}, 0
        held[site.host] = site
        size += site.size
    yield pa.RecordBatch.from_pylist([own.row() for own in held.values()], SITE_SCHEMA)
