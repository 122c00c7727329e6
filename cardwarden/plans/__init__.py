"""The warehouse layout, the daily load and the named jobs built on them."""
