"""Path resolution for pretrained tokenizer files."""

from __future__ import annotations

import os
from pathlib import Path

from quotemill.errors import JobError


def vocabulary_path(file_name: str) -> str:
    """Return the path of a file in the directory set by the `TOKENIZER_DIR` environment variable.

    Only the driver reads the file. The vocabulary is serialized to the executors with their tasks.
    """
    if "TOKENIZER_DIR" not in os.environ:
        raise JobError(f"set TOKENIZER_DIR to the folder that holds {file_name}")
    return str(Path(os.environ["TOKENIZER_DIR"], file_name))
