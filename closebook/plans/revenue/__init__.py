"""Revenue from served orders by business unit, partner and customer."""
