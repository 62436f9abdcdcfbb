"""DataFrame operators for cleaning, selection, preprocessing and evaluation."""
