"""A stand-in key-value client for the tests: each set_many appends JSON lines to a file."""

import json
import os
import time
import uuid


class FileClient:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"{time.time_ns():020d}-{uuid.uuid4().hex}.jsonl")

    def set_many(self, mapping):
        with open(self.path, "a", encoding="utf-8") as out:
            out.write(json.dumps(mapping) + "\n")


class FileClientFactory:
    def __init__(self, folder):
        self.folder = folder

    def __call__(self):
        return FileClient(self.folder)


def read_store(folder):
    """Replay every write in file order per client; later writes of a key win."""
    store = {}
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name), encoding="utf-8") as f:
            for line in f:
                store.update(json.loads(line))
    return store
