import hashlib
import os
import tempfile

import pytest

from ledgerline.operators import files as Fs


def test_binary_folders_scan_to_typed_rows(spark):
    root = tempfile.mkdtemp(prefix="receipts-")
    made = {"11/inbox/ForwardInvoice_ORD1.pdf": b"%PDF-1 a",
            "11/processed/a b (1).PDF": b"%PDF-1 a",
            "12/failed/scan": b"\xff\xd8 jpeg"}
    for rel, data in made.items():
        # Made-up receipt files for the test.
        path = os.path.join(root, "srv", "receipts", rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as f:
            f.write(data)
    stored = Fs.read_receipt_folders(spark, os.path.join(root, "srv", "receipts"))
    got = {r.filename: r for r in Fs.scan_files(stored).collect()}
    assert set(got) == {"ForwardInvoice_ORD1.pdf", "a b (1).PDF", "scan"}
    a = got["a b (1).PDF"]
    assert (a.account_id, a.zone, a.extension, a.length) == (11, "processed", "pdf", 8)
    assert a.sha256 == hashlib.sha256(b"%PDF-1 a").hexdigest() == got["ForwardInvoice_ORD1.pdf"].sha256
    assert got["scan"].extension is None and got["scan"].zone == "failed"


@pytest.mark.parametrize("named", [5000, 1])
def test_a_second_inventory_opens_only_changed_files(spark, tmp_path, monkeypatch, named):
    monkeypatch.setattr(Fs, "NAMED_FILES", named)
    folder = tmp_path / "srv" / "receipts" / "11" / "inbox"
    folder.mkdir(parents=True)

    def put(name, data, at):
        (folder / name).write_bytes(data)
        os.utime(folder / name, (at, at))
    put("old.pdf", b"one", 1_000)
    put("grown [1].pdf", b"two", 2_000)
    put("gone.pdf", b"six", 2_000)
    first = Fs.refresh_inventory(spark, str(tmp_path)).checkpoint()
    assert {r.filename for r in first.collect()} == {"old.pdf", "grown [1].pdf", "gone.pdf"}
    # Other bytes behind the same time and size show whether a file was opened.
    put("old.pdf", b"ONE", 1_000)
    put("grown [1].pdf", b"two more", 3_000)
    put("new {2}, a%20b.pdf", b"three", 3_000)
    (folder / "gone.pdf").unlink()
    second = Fs.refresh_inventory(spark, str(tmp_path), first).checkpoint()
    want = {"old.pdf": b"one", "grown [1].pdf": b"two more", "new {2}, a b.pdf": b"three"}
    assert {r.filename: r.sha256 for r in second.collect()} == {n: hashlib.sha256(b).hexdigest() for n, b in want.items()}
    assert Fs.refresh_inventory(spark, str(tmp_path), second).count() == 3
