from millrace.cli import main
from millrace.llm import jobs

if __name__ == "__main__":
    main(job_modules=[jobs])
