"""DataFrame-to-DataFrame steps: validation, Silver build, warehouse build and checks."""
