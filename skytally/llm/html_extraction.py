"""Extract the main text of web pages using a conditional random field over the DOM tree."""

from collections.abc import Sequence
from difflib import SequenceMatcher
from itertools import batched, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import iter_chunk_slices
from skytally.llm.frames import text_bytes
from skytally.llm.html_features import N_FEATURES, NodeBatch
from skytally.llm.html_tree import Page, parse_page
from skytally.llm.tasks import make_arrow_udf
from skytally.llm.tree_field import TreeCRF, fit_tree_crf

_PAGES_PER_STEP = 32
_HTML_BYTES_PER_BATCH = 1 << 20
# A page has no article if every node's content probability is below this value.
_MIN_PROBABILITY = 0.1


def fit_content_model(labelled_pages: DataFrame, max_pages: int = 5000) -> TreeCRF:
    """Fit the model on pages whose ``html`` is labelled with its main ``text``, one block per line.

    At most ``max_pages`` pages are used, sampled by hash. Rows with a null in either column are
    dropped, and ``ValueError`` is raised if no rows remain.
    """
    pages = labelled_pages.select("html", "text").dropna()
    sample = pages.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("there is no labelled page to learn from")
    return fit_on_pages(sample)


def extract_main_text(
    pages: DataFrame, model: TreeCRF, threshold: float = 0.5
) -> DataFrame:
    """Add a ``text`` column with the blocks of ``html`` that the model classifies as content.

    A block's probability must exceed ``threshold`` times the page's maximum node probability, so
    low confidence across a page does not discard its article. Pages with no article yield empty text.

    Character references are decoded, whitespace within a block collapses to one space, and blocks
    are joined in document order by a newline. ``<br>`` ends a block. Scripts, styles and hidden
    elements are ignored.

    Null or empty HTML yields empty text. Pages of any length or depth are parsed in full, even if
    malformed. Rows are processed independently, so duplicates are kept and empty input yields no
    rows. Other columns pass through, but an existing ``text`` column is replaced.
    """
    broadcast_model = pages.sparkSession.sparkContext.broadcast(model)

    def extract(htmls: pa.Array) -> pa.Array:
        texts = []
        for chunk_slice in iter_chunk_slices(htmls, _HTML_BYTES_PER_BATCH):
            decoded = [
                html.decode("utf-8-sig", "replace")
                for html in htmls[chunk_slice].to_pylist()
            ]
            texts += predict_main_texts(decoded, broadcast_model.value, threshold)
        return pa.array(texts, pa.string())

    extract_udf = make_arrow_udf(pages.sparkSession, extract, "STRING")
    return pages.withColumn("text", extract_udf(text_bytes("html")))


def fit_on_pages(labelled_pages: Sequence[tuple[str, str]]) -> TreeCRF:
    """Fit the model on in-memory (HTML, main text) pairs."""
    training_batches = []
    for batch in batched(labelled_pages, _PAGES_PER_STEP):
        pages = [parse_page(html) for html, _ in batch]
        labels = [
            _label_content_blocks(page, text) for page, (_, text) in zip(pages, batch)
        ]
        nodes = NodeBatch(pages)
        training_batches.append((nodes.forest(), nodes.states(np.concatenate(labels))))
    return fit_tree_crf(training_batches, N_FEATURES)


def predict_main_texts(
    htmls: Sequence[str], model: TreeCRF, threshold: float = 0.5
) -> list[str]:
    """Predict each page's main text. Message passing is batched across trees, level by level."""
    nodes = NodeBatch([parse_page(html) for html in htmls])
    marginals = model.content_marginals(nodes.forest())
    page_max = np.repeat(
        np.maximum.reduceat(marginals, nodes.bounds[:-1]), np.diff(nodes.bounds)
    )
    is_content = (
        (page_max >= _MIN_PROBABILITY) & (marginals > threshold * page_max)
    ).tolist()
    return [
        "\n".join(filter(None, compress(nodes.texts[start:end], is_content[start:end])))
        for start, end in pairwise(nodes.bounds.tolist())
    ]


def _label_content_blocks(page: Page, main_text: str) -> np.ndarray:
    """Return a mask of the nodes that match lines of ``main_text``.

    Sequence alignment distinguishes a headline from its duplicate in a menu.
    """
    text_nodes = [node for node, text in enumerate(page.texts) if text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [page.texts[node] for node in text_nodes], lines, autojunk=False
    )
    is_content = np.zeros(len(page.texts), bool)
    for start, _, size in matcher.get_matching_blocks():
        is_content[text_nodes[start : start + size]] = True
    return is_content
