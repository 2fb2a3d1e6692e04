"""DataFrame transformations for bars, feeds, panels and predictions."""
