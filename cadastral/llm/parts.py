"""Texts cut into parts that tokenizers encode independently, so that each distinct part is encoded once."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as Unicode defines it, which is what byte-level vocabularies are made with.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A word always begins at a space that something visible follows.
_CUT = re.compile(f" (?=[^{SPACE}])")
_NO_CUT = re.compile(f" (?![^{SPACE}])")


def cut(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """``(distinct parts, code of each part in text order, where each text starts)``.

    Joined in order, the parts give back the texts."""
    lists = pc.split_pattern(texts, " ")
    uneven = [i for i, text in enumerate(texts.to_pylist()) if _NO_CUT.search(text)]
    if uneven:
        own = pa.array([_CUT.split(texts[i].as_py()) for i in uneven], pa.list_(pa.string()))
        order = np.arange(len(texts))
        order[uneven] = len(texts) + np.arange(len(uneven))
        lists = pa.concat_arrays([lists.cast(own.type), own]).take(pa.array(order))
    starts = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    coded = lists.flatten().dictionary_encode()
    names = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    codes = coded.indices.to_numpy().astype("i8")
    codes[starts[:-1]] += len(names)  # a text's first part has no space in front of it
    used = np.zeros(2 * len(names), dtype=bool)
    used[codes] = True
    inner, first = np.flatnonzero(used[:len(names)]).tolist(), np.flatnonzero(used[len(names):]).tolist()
    return [" " + names[i] for i in inner] + [names[i] for i in first], (np.cumsum(used) - 1)[codes], starts


def lay_out(blobs: list[bytes], codes: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """For each text the bytes of its parts, end to end."""
    laid = pa.array(blobs, pa.binary()).take(pa.array(codes))
    ends = np.frombuffer(laid.buffers()[1], "i4")[starts]
    return pa.BinaryArray.from_buffers(pa.binary(), len(starts) - 1, [None, pa.py_buffer(ends), laid.buffers()[2]])
