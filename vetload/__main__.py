import sys

from vetload.cli import main

sys.exit(main())
