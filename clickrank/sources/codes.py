"""Links between encoded tables and the vocabularies needed to decode them.

Codes are dense, so they shift whenever the set of values changes. An encoded table therefore
records which sibling vocabulary tables it was written with.
"""

import posixpath
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from clickrank.errors import InputError
from clickrank.operators.columns import union_all
from clickrank.operators.vocabulary import CODE
from clickrank.runtime import files
from clickrank.schema import COLUMN_NAME, VALUE
from clickrank.sources.stages import read_stage, get_stage_id

_VOCABULARY_LINKS_FILE = "_vocabularies.json"


class LinkedVocabulary(NamedTuple):
    """A ``vocabulary`` and, for each encoded column, the stage id of its source table."""

    vocabulary: DataFrame
    versions: dict[str, str]


def link_vocabularies(
    spark: SparkSession, path: str, columns: Mapping[str, Sequence[str]]
) -> None:
    """Record which ``columns`` of the table at ``path`` each sibling vocabulary encoded."""
    links = {
        posixpath.basename(vocab_path): {
            "id": get_stage_id(spark, vocab_path),
            "columns": list(names),
        }
        for vocab_path, names in columns.items()
        if names
    }
    files.write_json(spark, f"{path}/{_VOCABULARY_LINKS_FILE}", links)


def read_linked_vocabulary(spark: SparkSession, path: str) -> LinkedVocabulary | None:
    """Return the union of the vocabularies linked to ``path``, or None if there are none."""
    vocab_dfs, versions = [], {}
    for name, link in (
        files.read_json(spark, f"{path}/{_VOCABULARY_LINKS_FILE}") or {}
    ).items():
        vocab_path = posixpath.join(posixpath.dirname(path.rstrip("/")), name)
        if get_stage_id(spark, vocab_path) != link["id"]:
            raise InputError(
                f"{vocab_path} is not the vocabulary that {path} was written with"
            )
        vocab_dfs.append(read_stage(spark, vocab_path).select(COLUMN_NAME, VALUE, CODE))
        versions |= dict.fromkeys(link["columns"], link["id"])
    return LinkedVocabulary(union_all(vocab_dfs), versions) if vocab_dfs else None
