"""Jobs on an entire stored catalog: audited maintenance, album merges and personal data erasure."""
