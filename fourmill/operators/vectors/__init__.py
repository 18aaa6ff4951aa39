"""Feature vector scaling, nearest-neighbour search and neighbour-based algorithms."""
