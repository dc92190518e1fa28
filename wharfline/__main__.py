"""Run a job from the command line: `python -m wharfline JOB --source FOLDER`."""

from wharfline.cli import main

if __name__ == "__main__":
    main()
