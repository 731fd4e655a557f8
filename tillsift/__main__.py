"""Entry point for `python -m tillsift` and for `spark-submit`."""

from tillsift.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
