"""Token counting, encoding and storage using pretrained vocabularies."""
