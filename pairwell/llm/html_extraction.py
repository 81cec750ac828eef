"""Extract the main text of web pages using per-host consensus.

Each page scores its containers and votes for the normalized tag-and-class path of the best one. Spark aggregates the
votes by host, then each page is parsed again and extracted at its host's consensus path. This recovers the article
even when a page's top-scoring container is a long comment thread or a list of teasers. A host can have any number of
consensus paths; each page is joined only to those it contains. Only the votes and one selected path per page are
shuffled. The pages themselves are shuffled only if the table of path overrides is too large to broadcast.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from pairwell.llm.batches import SLICE_SIZE, sliced_udf, iter_slices
from pairwell.llm.columns import unique_column_name, sanitize_text, expand_struct
from pairwell.llm.html_blocks import Page
from pairwell.operators.lookup import Lookup, join_lookup
from pairwell.workspace import materialize


@dataclass(frozen=True)
class ConsensusConfig:
    """A consensus path needs at least ``min_votes`` votes, from at least ``min_share`` of the host's pages that have it."""

    min_votes: int = 2
    min_share: float = 0.4


def extract_main_text(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Add ``text``, its source ``path`` and a ``by_consensus`` flag, overwriting columns with the same names.

    ``pages`` must have ``url`` and ``html`` columns. The text has one line per block, with character references decoded
    and whitespace collapsed. Pages with no host or no matching consensus path fall back to their top-scoring container.
    Null or empty HTML yields an empty string. All rows are preserved, and duplicate rows each count as a vote.
    """
    host_col, digest_col, override_path_col, has_override_col = (
        unique_column_name(pages, name)
        for name in ("host", "digest", "winner", "dissents")
    )
    overrides_df = _find_path_overrides(
        materialize(_collect_page_votes(pages)), config
    ).toDF(host_col, digest_col, override_path_col)
    keyed_df = pages.withColumns(
        {host_col: extract_host(col("url")), digest_col: _digest(sanitize_text("html"))}
    )
    joined_df = join_lookup(
        keyed_df,
        Lookup.of(overrides_df.withColumn(has_override_col, lit(True))),
        [host_col, digest_col],
        "left",
    )
    by_consensus = col(host_col).isNotNull() & (
        col(has_override_col).isNull() | col(override_path_col).isNotNull()
    )
    extract_udf = arrow_udf(
        _extract_batches, "text string, path string, by_consensus boolean"
    ).asNondeterministic()
    extracted_df = expand_struct(
        joined_df,
        extract_udf(sanitize_text("html"), col(override_path_col), by_consensus),
    )
    return extracted_df.drop(host_col, digest_col, override_path_col, has_override_col)


def find_consensus_paths(
    pages: DataFrame, config: ConsensusConfig = ConsensusConfig()
) -> DataFrame:
    """Return ``(host, paths)`` with each host's consensus paths, sorted by votes descending, then alphabetically."""
    consensus_df = _select_consensus_paths(
        _explode_candidate_paths(_collect_page_votes(pages)), config
    )
    return consensus_df.groupBy("host").agg(
        sort_array(collect_list(_path_sort_key())).path.alias("paths")
    )


def extract_host(url: Column) -> Column:
    """Extract the lower-cased host from a URL, without user info or port. Return null if there is no host."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def _digest(source: Column) -> Column:
    return unhex(sha2(source, 256))


def _path_sort_key() -> Column:
    return struct((-col("votes")).alias("rank"), "path")


def _collect_page_votes(pages: DataFrame) -> DataFrame:
    """Return the distinct ``paths``, ``best`` path and ``has_text`` flag (required to vote) of each page with a host."""
    vote_udf = sliced_udf(
        _compute_slice_votes, "paths array<string>, best string, has_text boolean"
    )
    with_host_df = pages.select(
        extract_host(col("url")).alias("host"), sanitize_text("html").alias("html")
    ).dropna()
    return expand_struct(
        with_host_df.withColumn("digest", _digest(col("html"))), vote_udf(col("html"))
    ).drop("html")


def _explode_candidate_paths(votes_df: DataFrame) -> DataFrame:
    paths_df = votes_df.withColumn("path", explode("paths"))
    return paths_df.select(
        "host",
        "digest",
        "path",
        "has_text",
        (col("path") == col("best")).alias("is_best"),
    )


def _select_consensus_paths(
    candidates_df: DataFrame, config: ConsensusConfig
) -> DataFrame:
    grouped = candidates_df.where("has_text").groupBy("host", "path")
    counts_df = grouped.agg(
        count("*").alias("n_pages"), count_if("is_best").alias("votes")
    )
    consensus_df = counts_df.where(
        col("votes")
        >= greatest(lit(config.min_votes), config.min_share * col("n_pages"))
    )
    return consensus_df.drop("n_pages")


def _find_path_overrides(votes_df: DataFrame, config: ConsensusConfig) -> DataFrame:
    """Return ``(host, digest, path)`` for pages whose most-voted consensus path is not their top-scoring path.

    ``path`` is null if the page contains no consensus path.
    """
    candidates_df = _explode_candidate_paths(votes_df)
    joined_df = join_lookup(
        candidates_df,
        Lookup.of(_select_consensus_paths(candidates_df, config)),
        ["host", "path"],
        "left",
    )
    # Keep the page's top-scoring path as a fallback even if it is not a consensus path.
    eligible_df = joined_df.where(col("votes").isNotNull() | col("is_best")).fillna(
        {"votes": -1}
    )
    top_ranked = F.min(
        struct(_path_sort_key().alias("precedence"), "path", "votes", "is_best")
    )
    selected_df = (
        eligible_df.groupBy("host", "digest")
        .agg(top_ranked.alias("choice"))
        .select("host", "digest", "choice.*")
    )
    is_consensus = col("votes") >= 0
    return selected_df.where(~(is_consensus & col("is_best"))).select(
        "host", "digest", when(is_consensus, col("path")).alias("path")
    )


def _compute_slice_votes(sources: pa.Array) -> pa.Array:
    traits_cache, votes = {}, []
    for source in sources.to_pylist():
        page = Page(source, traits_cache)
        best = page.best_container()
        votes.append(
            (
                sorted({container.path for container in page.containers}),
                best.path,
                best.score > 0,
            )
        )
    return pa.StructArray.from_arrays(
        list(map(pa.array, zip(*votes))), ["paths", "best", "has_text"]
    )


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for sources, override_paths, consensus_flags in batches:
        traits_cache, override_paths, consensus_flags = (
            {},
            iter(override_paths.to_pylist()),
            iter(consensus_flags.to_pylist()),
        )
        for batch_slice in iter_slices(sources, SLICE_SIZE):
            pages = (Page(source, traits_cache) for source in batch_slice.to_pylist())
            rows = [
                (*_extract_page_text(page, next(override_paths)), next(consensus_flags))
                for page in pages
            ]
            yield pa.StructArray.from_arrays(
                list(map(pa.array, zip(*rows))), ["text", "path", "by_consensus"]
            )


def _extract_page_text(page: Page, override_path: str | None) -> tuple[str, str]:
    """Return ``(text, path)`` for ``override_path``, defaulting to the page's top-scoring path.

    An article can span several containers with the same class, so their text is concatenated. Containers without a
    class or id are treated as unrelated, and only the top-scoring one is used.
    """
    path = page.best_container().path if override_path is None else override_path
    matching_containers = [
        container for container in page.containers if container.path == path
    ]
    best = max(matching_containers, key=lambda container: container.score)
    return (
        page.text_of([best] if best.traits.step == best.tag else matching_containers),
        path,
    )
