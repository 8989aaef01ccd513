"""DataFrame-to-DataFrame transformations. They take no paths and do not publish output.

Most are lazy. Those that reuse an aggregate materialize it eagerly to scratch storage.
"""
