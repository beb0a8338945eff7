"""Cataloguing and classification of cat and dog images, stored in one directory per class."""
