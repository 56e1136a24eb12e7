"""Task-side codecs and the distributed reader: decoding workbooks into rows, and protected packages."""
