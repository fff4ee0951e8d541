"""Reference implementation of tag-path scoring for well-formed pages of paragraphs in nested divs with class names."""

import math
import random
from collections import Counter, defaultdict
from xml.etree import ElementTree

from tests.llm.corpora import generate_text


def generate_random_page(rng: random.Random, depth: int = 0) -> str:
    parts = []
    for _ in range(rng.randint(1, 4)):
        if depth == 3 or depth and rng.random() < 0.6:
            parts.append(
                f"<p>{generate_text(rng.random(), rng.choice([2, 10, 40, 300]))}</p>"
            )
        else:
            class_name = rng.choice(["a", "b", "c", "d", "sidebar"])
            parts.append(
                f'<div class="{class_name}">{generate_random_page(rng, depth + 1)}</div>'
            )
    return "".join(parts)


def reference_main_text(page: str) -> str:
    """Extract the main text. A path is a tuple of nested div classes; its text comes from direct child paragraphs."""
    blocks, element_counts = [], Counter()

    def visit(element: ElementTree.Element, path: tuple) -> None:
        element_counts[path] += 1
        for child in element:
            if child.tag == "p":
                blocks.append((path, child.text))
            visit(child, (*path, child.get("class", "p")))

    visit(ElementTree.fromstring(f"<body>{page}</body>"), ())
    texts_by_path = defaultdict(list)
    for path, text in blocks:
        texts_by_path[path].append(text)

    def text_density(path: tuple) -> float:
        normalizer = len(texts_by_path[path]) ** 0.25 * element_counts[path] ** 0.75
        path_text = "".join(texts_by_path[path])
        return math.sqrt(
            len(path_text)
            / normalizer
            * math.sqrt(1 + (path_text.count(".") + path_text.count(",")) / normalizer)
        )

    initial_scores = {
        path: text_density(path) / (16 if "sidebar" in path else 1)
        for path in texts_by_path
    }
    main_path = max(
        (
            path
            for path in texts_by_path
            if "sidebar" not in path or initial_scores[path] > 2
        ),
        key=initial_scores.get,
        default=None,
    )
    if main_path is None:
        return ""

    def weight(path: tuple) -> float:
        return (
            1 / 16
            if any(
                name == "sidebar" and path[: i + 1] != main_path[: i + 1]
                for i, name in enumerate(path)
            )
            else 1
        )

    def decay(parent_path: tuple) -> float:
        n_children = sum(
            count for path, count in element_counts.items() if path[:-1] == parent_path
        )
        return 1 if n_children <= element_counts[parent_path] else 0.5

    def score(path: tuple) -> float:
        inherited_scores = [
            text_density(path[:i])
            * weight(path[:i])
            * math.prod(decay(path[:j]) for j in range(i + 1, len(path) + 1))
            for i in range(len(path))
            if path[:i] in texts_by_path
        ]
        return weight(path) * max([text_density(path), *inherited_scores])

    scores = {path: score(path) for path in texts_by_path}
    best_score = max(scores.values())
    best_indices = [
        i for i, (path, _) in enumerate(blocks) if scores[path] == best_score
    ]
    paths_in_span = {
        path
        for path, _ in blocks[best_indices[0] : best_indices[-1]]
        if weight(path) == 1
    }
    return "\n".join(
        text
        for path, text in blocks
        if scores[path] >= 0.4 * best_score or path in paths_in_span
    )
