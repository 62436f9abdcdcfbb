"""Text corpus preprocessing for language model training: filtering, scanning, packing and sharding.

Unless documented otherwise, an operator returns every input row, including duplicates, with its output columns added.
An output column overwrites an input column of the same name, and all other columns pass through unchanged.
An empty input produces an empty result with the usual schema.
"""
