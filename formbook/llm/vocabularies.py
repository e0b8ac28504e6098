"""Locate and read the files of public tokenizers."""

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the submitting machine reads the file; executors receive its contents by broadcast.
    """
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR], filename))


def read_pieces(path: str) -> list[bytes]:
    """Read the token pieces from a rank file, which has one base64-encoded piece and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines())
    return [
        piece for fields in lines if fields and (piece := base64.b64decode(fields[0]))
    ]
