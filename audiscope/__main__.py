import sys

from audiscope.cli import main

sys.exit(main())
