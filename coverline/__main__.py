"""Entry point for ``python -m coverline`` and for ``spark-submit``."""

from coverline.cli import main

if __name__ == "__main__":
    main()
