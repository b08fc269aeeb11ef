"""Main-text extraction from web pages using per-host wrapper induction.

A host's page trees are aligned by simple tree matching (Yang, 1991) and merged into one tree of
*slots*, the host's wrapper. Text that appears in a slot on every page is template text. Slots with
varying text are content, and the article is the part of a page with the most content.

Each page is first reduced to an outline. Slots that appear on too few pages to ever count as
template, such as those with a page-specific class name, are pruned. The rest form the wrapper.

Merging is a partial aggregation: each task merges the outlines it reads, so wrapper induction never
shuffles pages, and even a host with a third of all pages does not cause task skew.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from operator import itemgetter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    lit,
    lower,
    nvl,
    pmod,
    regexp_extract,
    xxhash64,
)

from lanewright.llm.batches import iter_text_chunks
from lanewright.llm.frames import checkpoint_to_storage
from lanewright.llm.page_trees import TEXT_TAG, Block, parse_page
from lanewright.operators.joins import lookup_join

# Minimum number of pages a line must appear on to count as template in a slot with varying text.
MIN_TEMPLATE_PAGES_IN_CONTENT = 5

_MAX_HOSTS_IN_MEMORY = 500
_MERGE_FAN_IN = 64
# Elements used for page layout rather than article structure.
_LAYOUT_TAGS = {
    "article",
    "center",
    "div",
    "form",
    "main",
    "section",
    "table",
    "td",
    "tr",
}


@dataclass(eq=False)
class Slot:
    """A node in a host's layout tree. Paragraphs with the same label and parent share a slot.

    Attributes:
        pages: the number of pages that contain the slot.
        chars: the total character count of its paragraphs across those pages.
        constants: the length of each text it contains on all of those pages, keyed by text hash.
    """

    label: str
    pages: int = 1
    chars: int = 0
    constants: dict[str, int] = field(default_factory=dict)
    children: list["Slot"] = field(default_factory=list)

    @property
    def size(self) -> int:
        return 1 + sum(child.size for child in self.children)


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return each ``host`` with a JSON ``wrapper`` induced from all of its pages."""
    schema = "host string, wrapper string"

    def merge_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_by_host(_prune_rare_slots(batches))

    def merge_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _iter_rows(batches, "host", "wrapper")
        return _merge_by_host(
            (host, _deserialize_wrapper(wrapper)) for host, wrapper in rows
        )

    host_pages = _with_hosts(pages).where("host <> ''").select("host", "text")
    outlines = checkpoint_to_storage(
        host_pages.mapInArrow(
            _extract_outlines, "host string, outline string, paths array<bigint>"
        )
    )
    with_frequent_paths = lookup_join(
        outlines.drop("paths"), _find_frequent_paths(outlines), ["host"], "left"
    )
    merged = with_frequent_paths.mapInArrow(merge_outlines, schema)
    for partition_key in (["host", pmod(xxhash64("wrapper"), _MERGE_FAN_IN)], ["host"]):
        partitioned = merged.repartition(*partition_key).sortWithinPartitions(
            "host", "wrapper"
        )
        merged = partitioned.mapInArrow(merge_wrappers, schema)
    return merged


def extract_articles(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and main ``text``, one block per line in page order.

    The entire ``html`` is parsed; null markup or markup without text yields an empty string. A page
    that is the only one for its host, or whose url has no host, has no template and is extracted
    from its markup alone. The same applies to pages that are all duplicates of one article. Rows
    are not deduplicated, other columns are ignored, and empty input returns no rows.

    Args:
        wrappers: precomputed output of ``induce_wrappers``, for example from an earlier crawl.
    """
    if wrappers is None:
        wrappers = checkpoint_to_storage(induce_wrappers(pages).hint("rebalance"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            parsed_wrappers = {
                wrapper_json: _deserialize_wrapper(wrapper_json)
                for wrapper_json in chunk["wrapper"].unique().drop_null().to_pylist()
            }
            rows = _iter_rows([chunk], "text", "wrapper")
            texts = [
                _extract_main_text(parse_page(html), parsed_wrappers.get(wrapper_json))
                for html, wrapper_json in rows
            ]
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], "text": texts}
            )

    schema = f"{pages.select('page_id', 'url').schema.toDDL()}, text string"
    return lookup_join(_with_hosts(pages), wrappers, ["host"], "left").mapInArrow(
        extract, schema
    )


def match_trees(first: Slot, second: Slot) -> list[tuple[Slot, Slot]]:
    """Align two trees using simple tree matching.

    Returns a maximum matching of slots with equal labels that preserves parents and sibling order.
    """
    if first.label != second.label:
        return []
    pairs, start = [(first, second)], 0
    # Leading children with identical structure can be matched greedily without losing optimality.
    for child, other in zip(first.children, second.children):
        if not _has_same_structure(child, other):
            break
        pairs += match_trees(child, other)
        start += 1

    # dp[j] is the best matching of the children so far with other_children[:j], stored as
    # (size, most recently added pairs, backpointer).
    other_children = second.children[start:]
    labels = {other.label for other in other_children}
    dp: list[tuple] = [(0, [], None)] * (len(other_children) + 1)
    for child in first.children[start:]:
        if child.label not in labels:
            continue
        row = dp[:1]
        for j, other in enumerate(other_children):
            matches = match_trees(child, other)
            candidate = dp[j][0] + len(matches), matches, dp[j]
            row.append(max(dp[j + 1], row[j], candidate, key=itemgetter(0)))
        dp = row
    reversed_pairs, entry = [], dp[-1]
    while entry:
        _, matches, entry = entry
        reversed_pairs += reversed(matches)
    return pairs + reversed_pairs[::-1]


def _has_same_structure(first: Slot, second: Slot) -> bool:
    roots_match = first.label == second.label and len(first.children) == len(
        second.children
    )
    return roots_match and all(
        map(_has_same_structure, first.children, second.children)
    )


def _with_hosts(pages: DataFrame) -> DataFrame:
    host = regexp_extract(
        "url", r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    markup = nvl("html", lit(""))
    return pages.select(
        "page_id", "url", lower(host).alias("host"), markup.alias("text")
    )


def _iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in columns))


def _serialize_wrapper(wrapper: Slot) -> str:
    return json.dumps(wrapper, default=vars)


def _deserialize_wrapper(wrapper_json: str) -> Slot:
    return json.loads(
        wrapper_json, object_hook=lambda obj: Slot(**obj) if "label" in obj else obj
    )


def _fingerprint_text(text: str) -> str:
    return f"{crc32(text.encode()):x}-{len(text)}"


def _build_outline(block: Block, runs_by_slot: dict[Slot, list[Block]]) -> Slot:
    """Build a single page's wrapper, recording each slot's text runs in ``runs_by_slot``."""
    slot, slots_by_label = Slot(block.label), {}
    for child in block.children:
        if not child.is_paragraph:
            slot.children.append(_build_outline(child, runs_by_slot))
            continue
        if child.label not in slots_by_label:
            slots_by_label[child.label] = Slot(f"{child.label} {TEXT_TAG}")
            slot.children.append(slots_by_label[child.label])
        runs_by_slot.setdefault(slots_by_label[child.label], []).extend(
            child.children or [child]
        )
    for paragraph_slot in slots_by_label.values():
        texts = [run.text for run in runs_by_slot[paragraph_slot]]
        paragraph_slot.chars = sum(map(len, texts))
        paragraph_slot.constants = {
            _fingerprint_text(text): len(text) for text in texts
        }
    return slot


def _hash_slot_paths(outline: Slot) -> dict[Slot, int]:
    """Hash each slot's label path from the root. Only slots with equal paths can be aligned."""
    slot_hashes = [(outline, 0)]
    for slot, path_hash in slot_hashes:
        slot_hashes += [
            (child, crc32(f"/{child.label}".encode(), path_hash))
            for child in slot.children
        ]
    return dict(slot_hashes)


def _extract_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        outlines, paths = [], []
        for html in chunk["text"].to_pylist():
            outline = _build_outline(parse_page(html), {})
            outlines.append(_serialize_wrapper(outline))
            paths.append(sorted(set(_hash_slot_paths(outline).values())))
        yield pa.record_batch(
            {"host": chunk["host"], "outline": outlines, "paths": paths}
        )


def _find_frequent_paths(outlines: DataFrame) -> DataFrame:
    """Return each host's ``paths`` frequent enough to count as template in ``_content_weights``."""
    path_groups = outlines.select("host", explode("paths").alias("path")).groupBy(
        "host", "path"
    )
    page_counts = outlines.groupBy("host").agg(count("*").alias("pages"))
    return (
        lookup_join(path_groups.count().where("count > 1"), page_counts, ["host"])
        .where(f"count >= {MIN_TEMPLATE_PAGES_IN_CONTENT} OR 2 * count >= pages")
        .groupBy("host")
        .agg(collect_list("path").alias("paths"))
    )


def _prune_rare_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Slot]]:
    """Yield each ``host`` and ``outline``, keeping only the slots whose path is in ``paths``."""
    for batch in batches:
        frequent_paths: dict[str, set[int]] = {}
        for i, (host, outline_json) in enumerate(
            _iter_rows([batch], "host", "outline")
        ):
            if host not in frequent_paths:
                frequent_paths[host] = set(batch["paths"][i].as_py() or ())
            outline = _deserialize_wrapper(outline_json)
            paths = _hash_slot_paths(outline)
            for slot in paths:
                slot.children = [
                    child
                    for child in slot.children
                    if paths[child] in frequent_paths[host]
                ]
            yield host, outline


def _merge(wrapper: Slot, other: Slot) -> None:
    """Merge the statistics and unmatched slots of ``other`` into ``wrapper`` in place."""
    target_by_source = {
        source: target for target, source in match_trees(wrapper, other)
    }
    pending = [(wrapper, other)]
    for target, source in pending:
        constants = target.constants if target.pages else source.constants
        target.constants = {
            key: size for key, size in constants.items() if key in source.constants
        }
        target.pages += source.pages
        target.chars += source.chars
        insert_pos = 0
        for child in source.children:
            if child not in target_by_source:
                target_by_source[child] = Slot(child.label, pages=0)
                target.children.insert(insert_pos, target_by_source[child])
            insert_pos = target.children.index(target_by_source[child], insert_pos) + 1
            pending.append((target_by_source[child], child))


def _merge_by_host(outlines: Iterable[tuple[str, Slot]]) -> Iterator[pa.RecordBatch]:
    """Merge wrappers by host. Yields exactly one row per host if the input is sorted by host."""
    merged: dict[str, Slot] = {}

    def flush() -> pa.RecordBatch:
        hosts = list(merged)
        wrappers = [_serialize_wrapper(slot) for slot in merged.values()]
        merged.clear()
        return pa.record_batch({"host": hosts, "wrapper": wrappers})

    for host, outline in outlines:
        if host not in merged and len(merged) == _MAX_HOSTS_IN_MEMORY:
            yield flush()
        _merge(merged.setdefault(host, Slot(outline.label, pages=0)), outline)
    if merged:
        yield flush()


def _extract_main_text(page: Block, wrapper: Slot | None) -> str:
    runs_by_slot: dict[Slot, list[Block]] = {}
    outline = _build_outline(page, runs_by_slot)
    lengths = {run: len(run.text) for runs in runs_by_slot.values() for run in runs}
    weights, constant_runs = dict(lengths), set()
    for slot, page_slot in match_trees(wrapper, outline) if wrapper else ():
        if page_slot in runs_by_slot and slot.pages > 1:
            constant_runs |= {
                run
                for run in runs_by_slot[page_slot]
                if slot.constants and _fingerprint_text(run.text) in slot.constants
            }
            weights |= _content_weights(
                slot, runs_by_slot[page_slot], constant_runs, wrapper.pages
            )
    if not any(weights.values()):
        weights = dict(lengths)
    weights |= {run: 0 for run in lengths if run.suspect}

    article_nodes = (
        node for block in _find_article_blocks(page, weights) for node in block.walk()
    )
    article_runs = [
        run for run in article_nodes if run.tag == TEXT_TAG and not run.suspect
    ]
    content_runs = [run for run in article_runs if weights[run]]
    # Mostly constant content means the host's pages are duplicates, so no template can be inferred.
    is_duplicate = (
        sum(
            lengths[run] if run in constant_runs else -lengths[run]
            for run in content_runs
        )
        > 0
    )
    return "\n".join(
        run.text for run in (article_runs if is_duplicate else content_runs)
    )


def _content_weights(
    slot: Slot, runs: list[Block], constant_runs: set[Block], num_host_pages: int
) -> dict[Block, float]:
    """Weight template runs 0, and split the slot's mean varying length per page among the rest."""
    constant_chars = sum(slot.constants.values())
    varying_chars = slot.chars / slot.pages - constant_chars
    if varying_chars:
        # More constant than varying text indicates a duplicated article, not a template.
        is_template = (
            slot.pages >= MIN_TEMPLATE_PAGES_IN_CONTENT
            and constant_chars <= varying_chars
        )
    else:
        is_template = 2 * slot.pages >= num_host_pages
    content_runs = [run for run in runs if not (is_template and run in constant_runs)]
    run_weight = max(
        varying_chars if is_template else varying_chars + constant_chars, 1
    ) / max(len(content_runs), 1)
    return dict.fromkeys(runs, 0) | dict.fromkeys(content_runs, run_weight)


def _find_article_blocks(page: Block, run_weights: dict[Block, float]) -> list[Block]:
    """Return the block containing the article, preceded by the headline if that is outside it."""
    blocks = list(page.walk())
    weights = dict(run_weights)
    for block in reversed(blocks):
        weights.setdefault(block, sum(weights[child] for child in block.children))

    def score_block(block: Block) -> float:
        """Return the block's weight, boosted 4x if it has a varying headline and much more text."""
        headline_weight = sum(
            weights[node] for node in block.walk() if node.tag == "h1"
        )
        return weights[block] * (4 if 0 < 3 * headline_weight < weights[block] else 1)

    best_article = max(
        (b for b in blocks if b.tag == "article"), key=score_block, default=None
    )
    container = (
        best_article
        if best_article and score_block(best_article) >= weights[page] / 4
        else page
    )
    while container.tag != "article" and container.children:
        best_child = max(container.children, key=score_block)
        siblings = [
            child
            for child in container.children
            if child is not best_child and weights[child]
        ]
        # Sibling prose or siblings of the same kind mean the child is only part of the article.
        has_specific_label = (
            best_child.label != best_child.tag or best_child.tag == "section"
        )
        match_by_label = (
            has_specific_label
            or len(best_child.children) == 1
            and best_child.is_paragraph
        )
        article_parts = [
            b
            for b in siblings
            if b.tag not in _LAYOUT_TAGS
            or match_by_label
            and b.label == best_child.label
        ]
        if best_child.tag not in _LAYOUT_TAGS or any(
            part.tag == "h1" for part in article_parts
        ):
            break
        if sum(map(weights.get, article_parts)) >= weights[container] / 10:
            break
        container = best_child

    headlines = [
        b for b in blocks[: blocks.index(container)] if b.tag == "h1" and weights[b]
    ]
    if any(block.tag == "h1" for block in container.walk()):
        return [container]
    return [*headlines[-1:], container]
