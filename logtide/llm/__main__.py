"""``python -m logtide.llm JOB --data FOLDER --output FOLDER``"""

from logtide.llm.cli import main

if __name__ == "__main__":
    main()
