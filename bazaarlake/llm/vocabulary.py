"""Reading public tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path


def read_model(model_file: str | None = None) -> bytes:
    """Content of a sentencepiece model file, by default piece_bpe_32k.model in TOKENIZER_DIR.

    The driver reads the file (about half a megabyte) and sends it to the tasks,
    so that executors need no copy.
    """
    return Path(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()
