"""Locate tokenizer files. They are read once on the driver and shipped with tasks, so executors need no local copy."""

import os
from pathlib import Path


def resolve_vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return str(Path(directory) / filename)
