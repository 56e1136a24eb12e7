"""Password-protected workbooks: the encrypted package inside a compound file.

A protected workbook is a compound file (the structured-storage container)
holding two streams: ``EncryptionInfo`` (an XML descriptor of the agile
encryption: AES-256 in CBC mode, SHA-512 key derivation with a spin count)
and ``EncryptedPackage`` (the original ZIP package, encrypted in 4096-byte
segments), next to the ``\x06DataSpaces`` storage that names the
encryption transform.  Decryption and encryption run per file inside Spark tasks; the
password never leaves the task's memory and is never part of an error.

AES comes from the system's libcrypto through ctypes; without it protected
workbooks are rejected before any file is written.
"""

from __future__ import annotations

import base64
import ctypes
import ctypes.util
import hashlib
import hmac
import os
import struct
from xml.parsers import expat

from gridloom.sources.cells import CFB_MAGIC, WorkbookError

SEGMENT = 4096
# Block keys of the agile encryption scheme (MS-OFFCRYPTO), in the order:
# verifier hash input, verifier hash value, encrypted key value, HMAC key, HMAC value.
BLOCK_VERIFIER_INPUT = bytes.fromhex("fea7d2763b4b9e79")
BLOCK_VERIFIER_VALUE = bytes.fromhex("d7aa0f6d3061344e")
BLOCK_KEY_VALUE = bytes.fromhex("146e0be7abacd0d6")
BLOCK_HMAC_KEY = bytes.fromhex("5fb2ad010cb9e1f6")
BLOCK_HMAC_VALUE = bytes.fromhex("a0677f02b22c8433")
SPIN_COUNT = 100_000
ENC_NS = "http://schemas.microsoft.com/office/2006/encryption"
PWD_NS = "http://schemas.microsoft.com/office/2006/keyEncryptor/password"

_lib = None


def _crypto():
    global _lib
    if _lib is None:
        name = ctypes.util.find_library("crypto") or "libcrypto.so.3"
        lib = ctypes.CDLL(name)
        lib.EVP_CIPHER_CTX_new.restype = ctypes.c_void_p
        lib.EVP_CIPHER_CTX_free.argtypes = [ctypes.c_void_p]
        lib.EVP_aes_256_cbc.restype = ctypes.c_void_p
        lib.EVP_aes_128_cbc.restype = ctypes.c_void_p
        lib.EVP_CipherInit_ex.argtypes = [ctypes.c_void_p, ctypes.c_void_p, ctypes.c_void_p, ctypes.c_char_p,
                                          ctypes.c_char_p, ctypes.c_int]
        lib.EVP_CIPHER_CTX_set_padding.argtypes = [ctypes.c_void_p, ctypes.c_int]
        lib.EVP_CipherUpdate.argtypes = [ctypes.c_void_p, ctypes.c_char_p, ctypes.POINTER(ctypes.c_int),
                                         ctypes.c_char_p, ctypes.c_int]
        lib.EVP_CipherFinal_ex.argtypes = [ctypes.c_void_p, ctypes.c_char_p, ctypes.POINTER(ctypes.c_int)]
        _lib = lib
    return _lib


def encryption_available() -> bool:
    try:
        _crypto()
        return True
    except OSError:
        return False


def _aes_cbc(key: bytes, iv: bytes, data: bytes, encrypt: bool) -> bytes:
    if len(data) % 16:
        raise WorkbookError("cipher input is not a whole number of blocks")
    lib = _crypto()
    cipher = lib.EVP_aes_256_cbc() if len(key) == 32 else lib.EVP_aes_128_cbc()
    ctx = lib.EVP_CIPHER_CTX_new()
    try:
        if not lib.EVP_CipherInit_ex(ctx, cipher, None, key, iv[:16], 1 if encrypt else 0):
            raise WorkbookError("cipher setup failed")
        lib.EVP_CIPHER_CTX_set_padding(ctx, 0)
        out = ctypes.create_string_buffer(len(data) + 32)
        n = ctypes.c_int(0)
        if not lib.EVP_CipherUpdate(ctx, out, ctypes.byref(n), data, len(data)):
            raise WorkbookError("cipher failed")
        total = n.value
        tail = ctypes.create_string_buffer(32)
        if not lib.EVP_CipherFinal_ex(ctx, tail, ctypes.byref(n)):
            raise WorkbookError("cipher failed")
        return out.raw[:total] + tail.raw[:n.value]
    finally:
        lib.EVP_CIPHER_CTX_free(ctx)


def _pad(data: bytes, block: int = 16) -> bytes:
    rem = len(data) % block
    return data if rem == 0 else data + b"\0" * (block - rem)


def _hash(*parts: bytes) -> bytes:
    h = hashlib.sha512()
    for p in parts:
        h.update(p)
    return h.digest()


_ROUNDS: list = []


def _password_hash(password: str, salt: bytes, spin: int) -> bytes:
    """SHA-512 of salt and password, rehashed ``spin`` times with the round number in front."""
    if len(_ROUNDS) < spin:
        _ROUNDS.extend(i.to_bytes(4, "little") for i in range(len(_ROUNDS), spin))
    h = _hash(salt, password.encode("utf-16-le"))
    sha = hashlib.sha512
    for prefix in _ROUNDS[:spin]:
        h = sha(prefix + h).digest()
    return h


def _block_key(h: bytes, block: bytes, bits: int) -> bytes:
    k = _hash(h, block)
    size = bits // 8
    return k[:size] if len(k) >= size else k + b"\x36" * (size - len(k))


# ---------------------------------------------------------------------------
# Compound files


FREE, END, FAT_SECT = 0xFFFFFFFF, 0xFFFFFFFE, 0xFFFFFFFD
NO_STREAM = 0xFFFFFFFF


def read_compound(data: bytes) -> dict:
    """Streams of a compound file by name (all storages flattened)."""
    if data[:8] != CFB_MAGIC:
        raise WorkbookError("not a compound file")
    (minor, major, _bo, sshift, mshift) = struct.unpack_from("<HHHHH", data, 24)
    n_fat, first_dir, _ts, cutoff, first_mfat, n_mfat, first_difat, n_difat = struct.unpack_from(
        "<IIIIIIII", data, 44)
    ssize = 1 << sshift
    msize = 1 << mshift

    def sector(i):
        off = (i + 1) * ssize
        return data[off:off + ssize]

    difat = list(struct.unpack_from("<109I", data, 76))
    nxt = first_difat
    for _ in range(n_difat):
        if nxt in (END, FREE):
            break
        s = sector(nxt)
        vals = struct.unpack(f"<{ssize // 4}I", s)
        difat.extend(vals[:-1])
        nxt = vals[-1]
    fat: list = []
    for s in difat[:n_fat]:
        if s in (FREE, END):
            continue
        fat.extend(struct.unpack(f"<{ssize // 4}I", sector(s)))

    def chain(start):
        out = []
        seen = 0
        while start not in (END, FREE) and start < len(fat):
            out.append(start)
            start = fat[start]
            seen += 1
            if seen > len(fat):
                raise WorkbookError("compound file has a cyclic sector chain")
        return out

    def read_chain(start, size=None):
        buf = b"".join(sector(i) for i in chain(start))
        return buf if size is None else buf[:size]

    dir_data = read_chain(first_dir)
    entries = []
    for off in range(0, len(dir_data), 128):
        e = dir_data[off:off + 128]
        if len(e) < 128:
            break
        name_len = struct.unpack_from("<H", e, 64)[0]
        name = e[:max(0, name_len - 2)].decode("utf-16-le", errors="replace")
        etype = e[66]
        start, size = struct.unpack_from("<IQ", e, 116)
        if major == 3:
            size &= 0xFFFFFFFF
        entries.append((name, etype, start, size))
    if not entries:
        raise WorkbookError("compound file has no directory")
    root = entries[0]
    mini_stream = read_chain(root[2], root[3]) if root[2] not in (END, FREE) else b""
    mfat: list = []
    if n_mfat:
        mfat_data = read_chain(first_mfat)
        mfat = list(struct.unpack(f"<{len(mfat_data) // 4}I", mfat_data))
    out = {}
    for name, etype, start, size in entries[1:]:
        if etype != 2:
            continue
        if size < cutoff:
            parts = []
            cur = start
            while cur not in (END, FREE) and cur < len(mfat) and len(parts) * msize < size:
                parts.append(mini_stream[cur * msize:(cur + 1) * msize])
                cur = mfat[cur]
            out[name] = b"".join(parts)[:size]
        else:
            out[name] = read_chain(start, size)
    return out


def _dir_entry(name: str, etype: int, start: int, size: int, left=NO_STREAM, right=NO_STREAM,
               child=NO_STREAM, red=False) -> bytes:
    raw = name.encode("utf-16-le") + b"\0\0"
    e = raw.ljust(64, b"\0")
    e += struct.pack("<HBB", len(raw), etype, 0 if red else 1)
    e += struct.pack("<III", left, right, child)
    e += b"\0" * 16 + struct.pack("<I", 0) + b"\0" * 16
    e += struct.pack("<IQ", start, size)
    return e


def _tree(indexes: list, names: list) -> tuple:
    """Balanced red-black tree over sibling entries: (root, {index: (left, right, red)})."""
    order = sorted(indexes, key=lambda i: (len(names[i]), names[i].upper()))
    links: dict = {}
    depth: dict = {}

    def build(lo, hi, d):
        if lo > hi:
            return NO_STREAM
        mid = (lo + hi) // 2
        i = order[mid]
        depth[i] = d
        left = build(lo, mid - 1, d + 1)
        right = build(mid + 1, hi, d + 1)
        links[i] = [left, right]
        return i

    root = build(0, len(order) - 1, 0)
    deepest = max(depth.values()) if depth else 0
    full = len(order) == (1 << (deepest + 1)) - 1
    return root, {i: (l, r, depth[i] == deepest and deepest > 0 and not full) for i, (l, r) in links.items()}


def write_compound(streams: list) -> bytes:
    """A version-4 compound file (4096-byte sectors) of streams and storages.

    ``streams`` lists (name, bytes) for a stream or (name, list) for a
    storage holding its own such list.
    """
    ssize, msize, cutoff = 4096, 64, 4096
    per_sector = ssize // 4
    sectors: list = []
    fat: list = []

    def alloc(data: bytes) -> int:
        if not data:
            return END
        n = (len(data) + ssize - 1) // ssize
        start = len(sectors)
        for k in range(n):
            sectors.append(data[k * ssize:(k + 1) * ssize].ljust(ssize, b"\0"))
            fat.append(start + k + 1 if k < n - 1 else END)
        return start

    # Flatten the tree: entry 0 is the root storage.
    names = ["Root Entry"]
    kinds = [5]
    datas: list = [None]
    children: dict = {0: []}

    def add(items, parent):
        for name, body in items:
            idx = len(names)
            names.append(name)
            children[parent].append(idx)
            if isinstance(body, list):
                kinds.append(1)
                datas.append(None)
                children[idx] = []
                add(body, idx)
            else:
                kinds.append(2)
                datas.append(body)

    add(streams, 0)
    mini = b""
    mfat: list = []
    starts = [END] * len(names)
    sizes = [0] * len(names)
    for i, data in enumerate(datas):
        if data is not None and len(data) < cutoff:
            first = len(mini) // msize
            n = max(1, (len(data) + msize - 1) // msize)
            mini += data.ljust(n * msize, b"\0")
            for k in range(n):
                mfat.append(first + k + 1 if k < n - 1 else END)
            starts[i], sizes[i] = (first if data else END), len(data)
    starts[0], sizes[0] = (alloc(mini) if mini else END), len(mini)
    for i, data in enumerate(datas):
        if data is not None and len(data) >= cutoff:
            starts[i], sizes[i] = alloc(data), len(data)
    mfat_bytes = struct.pack(f"<{len(mfat)}I", *mfat) if mfat else b""
    n_mfat = (len(mfat_bytes) + ssize - 1) // ssize
    mfat_start = alloc(mfat_bytes.ljust(n_mfat * ssize, b"\xff")) if mfat else END
    links: dict = {}
    child_of: dict = {}
    for parent, kids in children.items():
        root, tree = _tree(kids, names)
        child_of[parent] = root
        links.update(tree)
    entries = []
    for i, name in enumerate(names):
        left, right, red = links.get(i, (NO_STREAM, NO_STREAM, False))
        entries.append(_dir_entry(name, kinds[i], starts[i], sizes[i], left, right,
                                  child_of.get(i, NO_STREAM), red))
    empty = b"\0" * 64 + struct.pack("<HBB", 0, 0, 0) + struct.pack("<III", NO_STREAM, NO_STREAM, NO_STREAM) + b"\0" * 44
    slots = -(-len(entries) * 128 // ssize) * ssize // 128
    dir_start = alloc(b"".join(entries) + empty * (slots - len(entries)))
    # FAT sectors cover every sector including themselves.
    n_fat = 1
    while (len(sectors) + n_fat) > n_fat * per_sector:
        n_fat += 1
    if n_fat > 109:
        raise WorkbookError("workbook too large to encrypt in one compound file")
    fat_start = len(sectors)
    for _ in range(n_fat):
        fat.append(FAT_SECT)
        sectors.append(b"")
    fat += [FREE] * (n_fat * per_sector - len(fat))
    for k in range(n_fat):
        sectors[fat_start + k] = struct.pack(f"<{per_sector}I", *fat[k * per_sector:(k + 1) * per_sector])
    header = CFB_MAGIC + b"\0" * 16
    header += struct.pack("<HHHHH", 0x3E, 4, 0xFFFE, 12, 6) + b"\0" * 6
    header += struct.pack("<IIIIIIIII", 0, n_fat, dir_start, 0, cutoff, mfat_start, n_mfat, END, 0)
    difat = [fat_start + k for k in range(n_fat)] + [FREE] * (109 - n_fat)
    header += struct.pack("<109I", *difat)
    return header.ljust(ssize, b"\0") + b"".join(sectors)


def _lp_unicode(text: str) -> bytes:
    """A length-prefixed UTF-16 string padded to four bytes."""
    raw = text.encode("utf-16-le")
    return struct.pack("<I", len(raw)) + raw + b"\0" * (-len(raw) % 4)


def data_spaces() -> list:
    """The storage that names the encryption transform applied to ``EncryptedPackage``."""
    version = _lp_unicode("Microsoft.Container.DataSpaces") + struct.pack("<6H", 1, 0, 1, 0, 1, 0)
    entry = (struct.pack("<II", 1, 0) + _lp_unicode("EncryptedPackage")
             + _lp_unicode("StrongEncryptionDataSpace"))
    space_map = struct.pack("<II", 8, 1) + struct.pack("<I", len(entry) + 4) + entry
    definition = struct.pack("<II", 8, 1) + _lp_unicode("StrongEncryptionTransform")
    transform_id = _lp_unicode("{FF9A3F03-56EF-4613-BDD5-5A41C1D07246}")
    header = struct.pack("<II", 8 + len(transform_id), 1) + transform_id
    primary = (header + _lp_unicode("Microsoft.Container.EncryptionTransform") + struct.pack("<6H", 1, 0, 1, 0, 1, 0)
               + struct.pack("<IIII", 0, 0, 0, 4))
    return [("\x06DataSpaces", [
        ("Version", version),
        ("DataSpaceMap", space_map),
        ("DataSpaceInfo", [("StrongEncryptionDataSpace", definition)]),
        ("TransformInfo", [("StrongEncryptionTransform", [("\x06Primary", primary)])]),
    ])]


# ---------------------------------------------------------------------------
# Agile encryption


def _descriptor(xml: bytes) -> dict:
    out: dict = {}
    p = expat.ParserCreate(namespace_separator=" ")

    def no_dtd(*_a):
        raise WorkbookError("document type declarations are not accepted")

    def start(name, attrs):
        local = name.rsplit(" ", 1)[-1]
        if local in ("keyData", "dataIntegrity", "encryptedKey"):
            out[local] = dict(attrs)

    p.StartDoctypeDeclHandler = no_dtd
    p.StartElementHandler = start
    p.Parse(xml, True)
    return out


def decrypt_package(data: bytes, password: str) -> bytes:
    """The ZIP package of an encrypted workbook; a wrong password raises WorkbookError."""
    streams = read_compound(data)
    info = streams.get("EncryptionInfo")
    package = streams.get("EncryptedPackage")
    if info is None or package is None:
        raise WorkbookError("compound file is not an encrypted workbook")
    major, minor = struct.unpack_from("<HH", info, 0)
    if (major, minor) != (4, 4):
        raise WorkbookError(f"encryption version {major}.{minor} is not supported (agile 4.4 only)")
    d = _descriptor(info[8:])
    key_data, enc_key = d.get("keyData"), d.get("encryptedKey")
    if not key_data or not enc_key:
        raise WorkbookError("encryption descriptor has no password key")
    if enc_key.get("hashAlgorithm", "SHA512") != "SHA512" or key_data.get("cipherAlgorithm", "AES") != "AES":
        raise WorkbookError("only AES with SHA-512 is supported")
    salt = base64.b64decode(enc_key["saltValue"])
    bits = int(enc_key.get("keyBits", "256"))
    h = _password_hash(password, salt, int(enc_key.get("spinCount", SPIN_COUNT)))
    verifier_in = _aes_cbc(_block_key(h, BLOCK_VERIFIER_INPUT, bits), salt,
                           base64.b64decode(enc_key["encryptedVerifierHashInput"]), False)
    verifier_hash = _aes_cbc(_block_key(h, BLOCK_VERIFIER_VALUE, bits), salt,
                             base64.b64decode(enc_key["encryptedVerifierHashValue"]), False)
    salt_size = int(enc_key.get("saltSize", "16"))
    if _hash(verifier_in[:salt_size]) != verifier_hash[:64]:
        raise WorkbookError("the password does not open this workbook")
    secret = _aes_cbc(_block_key(h, BLOCK_KEY_VALUE, bits), salt,
                      base64.b64decode(enc_key["encryptedKeyValue"]), False)[:bits // 8]
    key_salt = base64.b64decode(key_data["saltValue"])
    size = struct.unpack_from("<Q", package, 0)[0]
    body = package[8:]
    out = []
    for k in range(0, (len(body) + SEGMENT - 1) // SEGMENT):
        iv = _hash(key_salt, struct.pack("<I", k))[:16]
        out.append(_aes_cbc(secret, iv, _pad(body[k * SEGMENT:(k + 1) * SEGMENT]), False))
    return b"".join(out)[:size]


def password_key(password: str) -> tuple:
    """A new salt and the password's hash under it, which takes a tenth of a second or more."""
    salt = os.urandom(16)
    return salt, _password_hash(password, salt, SPIN_COUNT)


def encrypt_package(package: bytes, password: str, key: tuple | None = None) -> bytes:
    """An encrypted workbook (compound file) holding ``package`` under ``password``.

    Workbooks saved together may share one ``password_key`` as ``key``; the
    key that encrypts the content is always a new one.
    """
    bits = 256
    pwd_salt, h = key or password_key(password)
    key_salt = os.urandom(16)
    secret, verifier, hmac_key = os.urandom(32), os.urandom(16), os.urandom(64)
    enc_verifier_in = _aes_cbc(_block_key(h, BLOCK_VERIFIER_INPUT, bits), pwd_salt, verifier, True)
    enc_verifier_hash = _aes_cbc(_block_key(h, BLOCK_VERIFIER_VALUE, bits), pwd_salt, _hash(verifier), True)
    enc_key = _aes_cbc(_block_key(h, BLOCK_KEY_VALUE, bits), pwd_salt, secret, True)
    parts = []
    for k in range(0, max(1, (len(package) + SEGMENT - 1) // SEGMENT)):
        iv = _hash(key_salt, struct.pack("<I", k))[:16]
        parts.append(_aes_cbc(secret, iv, _pad(package[k * SEGMENT:(k + 1) * SEGMENT]), True))
    enc_package = struct.pack("<Q", len(package)) + b"".join(parts)
    mac = hmac.new(hmac_key, enc_package, hashlib.sha512).digest()
    enc_hmac_key = _aes_cbc(secret, _hash(key_salt, BLOCK_HMAC_KEY)[:16], hmac_key, True)
    enc_hmac_value = _aes_cbc(secret, _hash(key_salt, BLOCK_HMAC_VALUE)[:16], mac, True)

    def b64(x):
        return base64.b64encode(x).decode()

    common = ('saltSize="16" blockSize="16" keyBits="256" hashSize="64" cipherAlgorithm="AES" '
              'cipherChaining="ChainingModeCBC" hashAlgorithm="SHA512"')
    xml = ('<?xml version="1.0" encoding="UTF-8" standalone="yes"?>\r\n'
           f'<encryption xmlns="{ENC_NS}" xmlns:p="{PWD_NS}" '
           'xmlns:c="http://schemas.microsoft.com/office/2006/keyEncryptor/certificate">'
           f'<keyData {common} saltValue="{b64(key_salt)}"/>'
           f'<dataIntegrity encryptedHmacKey="{b64(enc_hmac_key)}" encryptedHmacValue="{b64(enc_hmac_value)}"/>'
           f'<keyEncryptors><keyEncryptor uri="{PWD_NS}"><p:encryptedKey spinCount="{SPIN_COUNT}" {common} '
           f'saltValue="{b64(pwd_salt)}" encryptedVerifierHashInput="{b64(enc_verifier_in)}" '
           f'encryptedVerifierHashValue="{b64(enc_verifier_hash)}" encryptedKeyValue="{b64(enc_key)}"/>'
           '</keyEncryptor></keyEncryptors></encryption>')
    info = struct.pack("<HHI", 4, 4, 0x40) + xml.encode("utf-8")
    return write_compound(data_spaces() + [("EncryptionInfo", info), ("EncryptedPackage", enc_package)])


def encrypt_file(path: str, password: str) -> None:
    """Encrypt a staged workbook file in place."""
    from gridloom.plans.storage import read_file, write_bytes

    write_bytes(path, encrypt_package(read_file(path), password))


def is_encrypted_file(path: str) -> bool:
    from gridloom.plans.storage import resolve

    fs, p = resolve(path)
    with fs.open_input_stream(p) as fh:
        return fh.read(8) == CFB_MAGIC
