"""The manifest that downstream tools use to locate the document sets in an output folder.

The last file by name in ``<output>/manifest/`` is the current manifest. It has one JSON line per set::

    {"set_name": "programs", "version": 2, "documents": 96, "folders": ["programs/data/3f9c"], "path": null}

Read recursively, ``folders`` contain every current document exactly once; ``*.gz`` files are gzipped.
Once a set has been published, an uncompressed copy is also kept at the fixed ``path``
``<set_name>.json``; that field is null while the copy is being replaced. All paths are relative to the output folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from gradeloom.files import ManagedFiles, TemporaryFolder, HadoopPath
from gradeloom.runtime import run_concurrently
from gradeloom.sources.jsonl import open_document_set
from gradeloom.sources.versioned import Version

Entries = dict[str, dict[str, Any]]

# The files this process last published to each fixed path. No other files are ever deleted.
_owned_files: dict[str, ManagedFiles] = {}


class Manifest:
    def __init__(self, spark: SparkSession, output_path: str):
        self._spark = spark
        self._output = HadoopPath(spark, output_path)
        self._editions = self._output / "manifest"

    def entries(self) -> Entries:
        """Return the current manifest entries, keyed by set name."""
        return self._read(self._editions.names())

    def update(self, set_names: Sequence[str]) -> None:
        """Record the current version of the given sets and refresh the fixed paths if publishing is enabled."""
        self._write({set_name: self._entry(set_name) for set_name in set_names})
        if (self._output / "_superseded").exists():
            self.hand_over()

    def hand_over(self) -> None:
        """Publish sets whose fixed path is missing or stale, and enable publishing on every later update.

        The stale copy is moved aside first and, if this run wrote it, deleted to avoid storing two copies.
        Any other files remain under ``_superseded`` for a retention policy to clean up.
        """
        (self._output / "_superseded").make_folder()
        stale_entries = [
            entry for entry in self.entries().values() if entry["path"] is None
        ]
        published_entries = run_concurrently(
            self._spark, [partial(self._deliver, entry) for entry in stale_entries]
        )
        if published_entries:
            self._write({entry["set_name"]: entry for entry in published_entries})

    def _entry(self, set_name: str) -> dict[str, Any]:
        version = open_document_set(self._spark, f"{self._output}/{set_name}").current()
        folders = sorted(self._current_folders(set_name, version))
        metadata = {
            "set_name": set_name,
            "version": version.number,
            "documents": version.notes["documents"],
        }
        return {**metadata, "folders": folders, "path": None}

    def _current_folders(self, set_name: str, version: Version) -> Iterator[str]:
        for part in version.parts:
            folder = f"{set_name}/data/{part.folder}"
            if part.replaced:
                subdirs = (self._output / folder).names()
                yield from (
                    f"{folder}/{name}"
                    for name in subdirs
                    if int(name.partition("=")[2]) not in part.replaced
                )
            else:
                yield folder

    def _deliver(self, entry: dict[str, Any]) -> dict[str, Any]:
        path = f"{entry['set_name']}.json"
        folders = [f"{self._output}/{folder}" for folder in entry["folders"]]
        target_path = self._output / path
        superseded_path = self._output / f"_superseded/{uuid.uuid4().hex}-{path}"
        if target_path.exists():
            target_path.publish_as(superseded_path)
            if stale_files := _owned_files.pop(str(target_path), None):
                stale_files.remove_from(superseded_path)
        with TemporaryFolder(
            self._spark, f"{self._output}/_drafts", "delivery"
        ) as staging_folder:
            self._spark.read.text(folders, recursiveFileLookup=True).write.text(
                f"{staging_folder}/lines"
            )
            _owned_files[str(target_path)] = ManagedFiles(staging_folder, "lines")
            (staging_folder / "lines").publish_as(target_path)
        return {**entry, "path": path}

    def _read(self, manifest_files: list[str]) -> Entries:
        lines = (
            (self._editions / manifest_files[-1]).read_text().splitlines()
            if manifest_files
            else []
        )
        return {entry["set_name"]: entry for entry in map(json.loads, lines)}

    def _write(self, updated_entries: Entries) -> None:
        manifest_files = self._editions.names()
        seq_no = (
            int(manifest_files[-1].removesuffix(".json")) + 1 if manifest_files else 1
        )
        entries = sorted((self._read(manifest_files) | updated_entries).items())
        (self._editions / f"{seq_no:010d}.json").create_text(
            "".join(f"{json.dumps(entry)}\n" for _, entry in entries)
        )
